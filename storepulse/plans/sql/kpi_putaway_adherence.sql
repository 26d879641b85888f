-- Pending putaway items within the class time limit per country, day and storage class.
WITH b AS (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, date AS day,
         CASE WHEN starts_with(upper(trim(src_wh_code)), 'OG-AMB-') THEN 'ambient'
              WHEN starts_with(upper(trim(src_wh_code)), 'OG-CHL-') THEN 'chiller'
              WHEN starts_with(upper(trim(src_wh_code)), 'OG-FRZ-') THEN 'frozen'
              WHEN starts_with(upper(trim(src_wh_code)), 'OG-UFR-') THEN 'ultrafresh'
              WHEN starts_with(upper(trim(src_wh_code)), 'OG-FNV-') THEN 'fnv'
              ELSE 'others' END AS storage_class,
         ageing_in_mins, items_pending FROM backlog),
c AS (SELECT country, day, storage_class, coalesce(sum(items_pending), 0)::BIGINT AS pending,
             coalesce(sum(CASE WHEN ageing_in_mins <= CASE WHEN storage_class = 'ambient' THEN 360 ELSE 30 END THEN items_pending END), 0)::BIGINT AS within
      FROM b GROUP BY 1, 2, 3)
SELECT country, day, storage_class, pending, within, CASE WHEN pending > 0 THEN ((2 * 1000 * CAST(within AS HUGEINT) + pending) // (2 * CAST(pending AS HUGEINT)))::DOUBLE / 10 END AS value FROM c
