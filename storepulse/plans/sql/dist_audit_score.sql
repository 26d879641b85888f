-- Audit scores on each country's single newest audit date.
WITH a AS (SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, partner_wh_code, score1, audit_date FROM audits WHERE score1 IS NOT NULL),
m AS (SELECT country, max(audit_date) AS d FROM a GROUP BY 1)
SELECT a.country, a.partner_wh_code AS ds_code, a.score1 AS value
FROM a JOIN m ON a.country = m.country AND a.audit_date = m.d
