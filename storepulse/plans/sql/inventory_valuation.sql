-- Stock on hand per store at the newest positive unit cost of its country.
WITH c AS (
@latest_unit_cost@
),
s AS (SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, warehouse AS ds_code, sku, coalesce(qty, 0) AS qty FROM stock_book WHERE record = 'stock')
SELECT s.country, ds_code, sum(qty)::BIGINT AS live_inv_units, round(sum(qty * coalesce(cost_price, 0)::DECIMAL(18,4)), 2)::DOUBLE AS live_inv_value,
       CASE WHEN sum(qty) > 0 THEN ((2000 * sum(CASE WHEN cost_price IS NULL THEN 0 ELSE qty END) + sum(qty)) // (2 * sum(qty)))::DOUBLE / 10 END AS cost_coverage_pct
FROM s LEFT JOIN c ON c.country = s.country AND c.sku = s.sku GROUP BY 1, 2
