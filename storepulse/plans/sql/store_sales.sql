-- Orders and GMV per store and day after mapping site codes to stores.
WITH sm AS (SELECT DISTINCT wh_code AS site_code, partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores WHERE wh_code IS NOT NULL)
SELECT sm.country, s.created_date_uae AS day, sm.ds_code, sum(s.order_nr_cnt)::BIGINT AS orders,
       CAST(sum(s.gmv) AS DECIMAL(28, 4)) AS gmv
FROM site_sales s JOIN sm ON s.wh_code = sm.site_code
GROUP BY 1, 2, 3
