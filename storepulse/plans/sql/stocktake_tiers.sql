-- The five stores with the largest share of unfinished stock-count jobs per country and day.
WITH jobs AS (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, created_date AS day, partner_warehouse_code AS ds_code, id_stock_take_job_queue AS job,
         max(CASE WHEN status_desc = 'completed' THEN 1 ELSE 0 END) AS done
  FROM stock_counts GROUP BY 1, 2, 3, 4),
a AS (SELECT country, day, ds_code, count(*) AS jobs_created, sum(done)::BIGINT AS jobs_completed FROM jobs GROUP BY 1, 2, 3 HAVING count(*) >= 5),
p AS (SELECT *, ((2000 * jobs_completed + jobs_created) // (2 * jobs_created))::DOUBLE / 10 AS jobs_adherence_pct FROM a),
g AS (SELECT *, round(100 - jobs_adherence_pct, 1) AS adherence_gap_pct FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY adherence_gap_pct DESC, ds_code) AS rn FROM g WHERE adherence_gap_pct >= 15)
SELECT * EXCLUDE (rn), CAST(CASE WHEN adherence_gap_pct >= 50 THEN 3 WHEN adherence_gap_pct >= 30 THEN 2 ELSE 1 END AS INTEGER) AS tier FROM r WHERE rn <= 5
