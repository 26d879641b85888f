-- Newest version of each site, SKU and day in the expiry log; exact copies once, ties kept.
WITH newest AS (
  SELECT DISTINCT wh_code, sku, date_, updated_at, country_code, ds_code, ds_name, category, sub_category,
         fefo_breach, exp_nl_units, ex_nl_value
  FROM (SELECT *, max(updated_at) OVER (PARTITION BY wh_code, sku, date_) AS mx FROM expiry_log) t
  WHERE updated_at = mx)
SELECT wh_code, sku, date_, updated_at, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country_code, ds_code, ds_name, category,
       sub_category, fefo_breach, exp_nl_units, ex_nl_value
FROM newest
