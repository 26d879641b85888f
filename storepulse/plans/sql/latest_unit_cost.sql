-- Newest positive unit cost per country and SKU; the largest wins within the newest month.
SELECT country, sku, year_month, cost_price FROM (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, sku, year_month, cost_price,
         row_number() OVER (PARTITION BY CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END, sku ORDER BY year_month DESC, cost_price DESC) AS rn
  FROM unit_costs WHERE cost_price > 0) t
WHERE rn = 1
