-- Skipped items by reason over picked items per store and day.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
sk AS (
  SELECT partner_wh_code AS ds_code, CAST(timezone('UTC', date_) AS DATE) AS day, sum(items) AS skips,
         coalesce(sum(CASE WHEN contains(lower(reason_), 'not_found') OR contains(lower(reason_), 'missing') THEN items END), 0) AS missing,
         coalesce(sum(CASE WHEN contains(lower(reason_), 'damag') THEN items END), 0) AS damaged,
         coalesce(sum(CASE WHEN contains(lower(reason_), 'expir') THEN items END), 0) AS expired
  FROM skips GROUP BY 1, 2),
pk AS (SELECT store AS ds_code, date AS day, sum(outbound_qty) AS picked FROM picking GROUP BY 1, 2)
SELECT st.country, sk.day, sk.ds_code, picked::BIGINT AS picked, skips::BIGINT AS skips, missing::BIGINT AS missing,
       damaged::BIGINT AS damaged, expired::BIGINT AS expired, CASE WHEN picked > 0 THEN ((2 * 10000 * CAST(skips AS HUGEINT) + picked) // (2 * CAST(picked AS HUGEINT)))::DOUBLE / 100 END AS skip_pct
FROM sk JOIN pk USING (ds_code, day) JOIN st USING (ds_code)
WHERE skips > 0 AND picked > 0
