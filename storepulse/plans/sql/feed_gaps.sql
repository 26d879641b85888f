-- Every day of a feed's span that a live store lacks, joined to runs of consecutive days.
WITH sessions AS (
@country_union@
),
live AS (SELECT DISTINCT partner_wh_code AS ds_code, wh_code AS site FROM stores WHERE lower(trim(ds_status)) = 'live'),
d AS (
  SELECT 'attendance' AS feed, wh_code AS ds_code, created_date AS day FROM attendance
  UNION SELECT 'picking', store, date FROM picking
  UNION SELECT 'putaway', ds_code, day FROM sessions
  UNION SELECT 'expiry_log', ds_code, date_ FROM expiry_log
  UNION SELECT 'site_sales', live.ds_code, created_date_uae FROM site_sales LEFT JOIN live ON live.site = site_sales.wh_code
  UNION SELECT 'backlog', ds_code, date FROM backlog
  UNION SELECT 'stock_counts', partner_warehouse_code, created_date FROM stock_counts),
span AS (SELECT feed, min(day) AS a, max(day) AS b FROM d GROUP BY 1),
wanted AS (SELECT DISTINCT feed, ds_code, a, b FROM span, live WHERE feed <> 'site_sales' OR site IS NOT NULL),
silent AS (
  SELECT w.feed, w.ds_code, w.b, w.day FROM (SELECT *, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM wanted) w
  ANTI JOIN d ON d.feed = w.feed AND d.ds_code = w.ds_code AND d.day = w.day),
g AS (SELECT *, day - row_number() OVER (PARTITION BY feed, ds_code ORDER BY day)::INT AS k FROM silent)
SELECT feed, ds_code, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days, max(day) = any_value(b) AS still_silent FROM g GROUP BY feed, ds_code, k
