-- Pending putaway items and those past the class time limit per store, day and class.
WITH b AS (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, date AS day, ds_code, CASE WHEN starts_with(upper(trim(src_wh_code)), 'OG-AMB-') THEN 'ambient' WHEN starts_with(upper(trim(src_wh_code)), 'OG-CHL-') THEN 'chiller' WHEN starts_with(upper(trim(src_wh_code)), 'OG-FRZ-') THEN 'frozen' WHEN starts_with(upper(trim(src_wh_code)), 'OG-UFR-') THEN 'ultrafresh' WHEN starts_with(upper(trim(src_wh_code)), 'OG-FNV-') THEN 'fnv' ELSE 'others' END AS storage_class, ageing_in_mins, items_pending
  FROM backlog),
agg AS (
  SELECT country, day, ds_code, storage_class, sum(items_pending) AS total_pending,
         coalesce(sum(CASE WHEN ageing_in_mins > CASE storage_class WHEN 'ambient' THEN 360 WHEN 'chiller' THEN 60 ELSE 30 END
                           THEN items_pending END), 0) AS breach_qty
  FROM b WHERE storage_class <> 'others' GROUP BY 1, 2, 3, 4)
SELECT country, day, ds_code, storage_class, total_pending::BIGINT AS total_pending, breach_qty::BIGINT AS breach_qty,
       CASE WHEN total_pending > 0 THEN ((2 * 1000 * CAST(breach_qty AS HUGEINT) + total_pending) // (2 * CAST(total_pending AS HUGEINT)))::DOUBLE / 10 END AS breach_pct
FROM agg WHERE total_pending > 0
