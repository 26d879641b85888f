-- Share of stock-take queue jobs completed per country and day.
WITH c AS (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, created_date AS day,
         count(DISTINCT id_stock_take_job_queue) FILTER (WHERE status_desc = 'completed') AS completed,
         count(DISTINCT id_stock_take_job_queue) FILTER (WHERE status_desc IN ('completed', 'pending_approval') OR status_desc IS NULL) AS eligible
  FROM stock_counts GROUP BY 1, 2)
SELECT country, day, completed::BIGINT AS completed, eligible::BIGINT AS eligible, CASE WHEN eligible > 0 THEN ((2 * 1000 * CAST(completed AS HUGEINT) + eligible) // (2 * CAST(eligible AS HUGEINT)))::DOUBLE / 10 END AS value FROM c
