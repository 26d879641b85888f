-- Store-day FEFO breaches over orders, all categories, to four places.
WITH snap AS (
@latest_expiry_snapshot@
),
sales AS (
@store_sales@
),
agg AS (
  SELECT country_code AS country, date_ AS day, ds_code, min(ds_name) AS ds_name, count(*) AS skus_total,
         count(*) FILTER (WHERE fefo_breach) AS skus_breached, sum(exp_nl_units) AS breach_units,
         sum(coalesce(ex_nl_value, 0)) AS value
  FROM snap
  GROUP BY 1, 2, 3)
SELECT agg.country, agg.day, agg.ds_code, CASE WHEN sales.orders > 0 THEN ((2 * 1000000 * CAST(skus_breached AS HUGEINT) + sales.orders) // (2 * CAST(sales.orders AS HUGEINT)))::DOUBLE / 10000 END AS value
FROM agg JOIN sales ON agg.ds_code = sales.ds_code AND agg.day = sales.day
WHERE skus_breached > 0 AND sales.orders > 0
