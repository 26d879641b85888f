-- Stock adjustments per store-day, and their value over that of the stock on hand.
WITH v AS (
@inventory_valuation@
),
st AS (SELECT DISTINCT partner_wh_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
a AS (
  SELECT st.country, put_date AS day, warehouse AS ds_code,
         coalesce(sum(positive_variance_units), 0)::BIGINT AS adj_up_units, coalesce(sum(negative_variance_units), 0)::BIGINT AS adj_down_units,
         coalesce(sum(positive_variance_value), 0) AS up, coalesce(sum(negative_variance_value), 0) AS down
  FROM stock_book b JOIN st ON st.partner_wh_code = b.warehouse WHERE record = 'adjustment' GROUP BY 1, 2, 3),
r AS (SELECT *, round(up + down, 2) AS adj FROM a WHERE round(up + down, 2) > 0)
SELECT r.country, day, r.ds_code, adj_up_units, adj_down_units, round(up, 2)::DOUBLE AS adj_up_value, round(down, 2)::DOUBLE AS adj_down_value,
       adj::DOUBLE AS adj_value, live_inv_value,
       CASE WHEN live_inv_value > 0 THEN
         ((200000 * (adj * 100)::HUGEINT + round(live_inv_value * 100)::HUGEINT) // (2 * round(live_inv_value * 100)::HUGEINT))::DOUBLE / 1000 END AS adj_pct
FROM r LEFT JOIN v ON v.country = r.country AND v.ds_code = r.ds_code
