-- One clean row per store code of the operating countries.
SELECT DISTINCT partner_wh_code AS ds_code, wh_code AS site_code, id_warehouse, regexp_replace(ds_name, '^\s+|\s+$', '', 'g') AS ds_name,
       regexp_replace(area_name_en, '^\s+|\s+$', '', 'g') AS area_name_en, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country,
       CASE WHEN ds_status IS NULL THEN NULL
            ELSE upper(substr(trim(ds_status), 1, 1)) || lower(substr(trim(ds_status), 2)) END AS ds_status,
       am_name, lower(trim(am_email)) AS am_email
FROM stores
WHERE partner_wh_code IS NOT NULL AND CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END IN ('ae', 'sa', 'eg', 'bh')
