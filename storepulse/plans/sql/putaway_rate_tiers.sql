-- Putaway rates of stores and workers below their country's store rates of the seven days before.
WITH stores_ AS (
@putaway_rate_store@
),
workers AS (
@putaway_rate_worker@
),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-08', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
sample AS (SELECT s.country, d.day, s.iph FROM stores_ s JOIN days d ON s.day BETWEEN d.day - 7 AND d.day - 1 WHERE s.iph > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY iph) - 1 AS idx, count(*) OVER (PARTITION BY country, day) AS n FROM sample),
cuts AS (
  SELECT country, day, max(CASE WHEN idx = round_even(0.1::DOUBLE * (n - 1), 0) THEN iph END) AS p10,
         max(CASE WHEN idx = round_even(0.2::DOUBLE * (n - 1), 0) THEN iph END) AS p20, max(CASE WHEN idx = round_even(0.5::DOUBLE * (n - 1), 0) THEN iph END) AS p50
  FROM ranked GROUP BY 1, 2),
r AS (
  SELECT country, day, 'store' AS view, ds_code AS entity, ds_code, inbound_qty, inbound_time FROM stores_ WHERE jobs >= 10
  UNION ALL
  SELECT country, day, 'worker', ds_code || '|' || id_user, ds_code, inbound_qty, inbound_time FROM workers WHERE inbound_qty >= 50),
t AS (
  SELECT r.country, r.day, view, entity, ds_code,
         ((2 * 36000 * CAST(inbound_qty AS HUGEINT) + inbound_time) // (2 * CAST(inbound_time AS HUGEINT)))::DOUBLE / 10 AS iph, p10, p20, p50
  FROM r JOIN cuts ON cuts.country = r.country AND cuts.day = r.day),
g AS (SELECT country, day, view, entity, ds_code, iph, CAST(CASE WHEN iph < p10 THEN 3 WHEN iph < p20 THEN 2 WHEN iph < p50 THEN 1 END AS INTEGER) AS tier FROM t)
SELECT * FROM g WHERE tier IS NOT NULL
