-- Skipped items by reason per store, day and picker.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
sk AS (
  SELECT partner_wh_code AS ds_code, CAST(timezone('UTC', date_) AS DATE) AS day, skipped_by AS picker, sum(items) AS skips,
         coalesce(sum(CASE WHEN contains(lower(reason_), 'not_found') OR contains(lower(reason_), 'missing') THEN items END), 0) AS missing,
         coalesce(sum(CASE WHEN contains(lower(reason_), 'damag') THEN items END), 0) AS damaged,
         coalesce(sum(CASE WHEN contains(lower(reason_), 'expir') THEN items END), 0) AS expired
  FROM skips GROUP BY 1, 2, 3)
SELECT st.country, sk.day, sk.ds_code, picker, skips::BIGINT AS skips, missing::BIGINT AS missing,
       damaged::BIGINT AS damaged, expired::BIGINT AS expired
FROM sk JOIN st USING (ds_code)
WHERE skips > 0
