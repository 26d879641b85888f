-- Putaway sessions: the own feed with its stores' countries, and the shared feed for the countries without one of their own.
WITH s AS (SELECT DISTINCT partner_wh_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
u AS (
  SELECT s.country, p.* EXCLUDE (country_code) FROM putaway p JOIN s ON s.partner_wh_code = p.dist_partner_code WHERE p.feed = 'own'
  UNION ALL
  SELECT CASE country_code WHEN 3 THEN 'eg' ELSE 'bh' END, * EXCLUDE (country_code) FROM putaway WHERE feed = 'shared' AND country_code IN (3, 4))
SELECT country, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, dist_partner_code AS ds_code, date AS worked_at, id_user, completed_count, total_sec FROM u
