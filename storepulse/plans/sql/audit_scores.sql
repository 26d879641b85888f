-- Each store's newest scored audit and its failing weekly scores.
WITH d AS (SELECT DISTINCT * FROM audits WHERE score1 IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY partner_wh_code ORDER BY audit_date DESC, score1 ASC,
         DS_name ASC NULLS FIRST, area_name_en ASC NULLS FIRST, Fulfilment_AM ASC NULLS FIRST, lead_name ASC NULLS FIRST,
         logistic_head_name ASC NULLS FIRST, score2 ASC NULLS FIRST, score3 ASC NULLS FIRST, score4 ASC NULLS FIRST,
         country_code ASC NULLS FIRST) AS rn
  FROM d)
SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, partner_wh_code AS ds_code, audit_date, DS_name AS ds_name, area_name_en,
       Fulfilment_AM AS fulfilment_am, lead_name, logistic_head_name, score1, score2, score3, score4,
       CAST(coalesce((score1 < 0.85)::INTEGER, 0) + coalesce((score2 < 0.85)::INTEGER, 0)
            + coalesce((score3 < 0.85)::INTEGER, 0) + coalesce((score4 < 0.85)::INTEGER, 0) AS INTEGER) AS fails_in_4w
FROM r WHERE rn = 1
