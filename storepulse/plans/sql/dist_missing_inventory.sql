-- Store-day unrounded missing stock value over GMV, to four places.
WITH per_sku AS (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, created_date AS day, partner_warehouse_code AS ds_code, psku_code AS sku,
         sum(variance_) AS net,
         count(*) FILTER (WHERE status_desc IN ('completed', 'pending_approval')
                          AND job_line_status IN ('present', 'excess')) AS expected
  FROM stock_counts GROUP BY 1, 2, 3, 4),
cost AS (
@latest_unit_cost@
),
svv AS (
  SELECT p.country, p.day, p.ds_code, sum(expected) AS expected_qty, sum(net) AS net_variance_qty,
         sum(abs(net)) AS missing_qty, sum(abs(net) * coalesce(c.cost_price, 0)) AS missing_value_exact
  FROM per_sku p LEFT JOIN cost c ON p.country = c.country AND p.sku = c.sku
  GROUP BY 1, 2, 3),
sales AS (
@store_sales@
),
v AS (
  SELECT svv.country, svv.day, svv.ds_code,
         ((2000000 * CAST(missing_value_exact * 10000 AS HUGEINT) + CAST(gmv * 10000 AS HUGEINT))
           // (2 * CAST(gmv * 10000 AS HUGEINT)))::DOUBLE / 10000 AS value
  FROM svv JOIN sales ON svv.country = sales.country AND svv.day = sales.day AND svv.ds_code = sales.ds_code
  WHERE sales.gmv > 0)
SELECT * FROM v WHERE value > 0
