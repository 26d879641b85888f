-- Expiry loss per country and day over the newest expiry-log versions, all categories.
WITH snap AS (
@latest_expiry_snapshot@
)
SELECT country_code AS country, date_ AS day, round(sum(coalesce(ex_nl_value, 0)), 0)::DOUBLE AS loss_value,
       count(*) FILTER (WHERE fefo_breach) AS breached, count(*) AS total
FROM snap GROUP BY 1, 2
