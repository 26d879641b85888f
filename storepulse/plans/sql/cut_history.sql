-- The rolling cuts of each report day, taken anew at every midnight from its end on; a version for every change.
WITH s AS (SELECT DISTINCT partner_wh_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-08', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
nights AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) + 1 AS night FROM picking UNION SELECT day + 1 FROM days),
asked AS (SELECT day, night FROM days, nights WHERE night > day AND night <= day + 40),
f AS (SELECT store, date AS d, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) + 1 AS since, total_orders AS o, outbound_qty AS q, outbound_time_picking AS t FROM picking),
rates AS (
  SELECT country, a.day, a.night, store, d, sum(o) AS opd, 3600.0::DOUBLE * sum(q)::DOUBLE / sum(t)::DOUBLE AS iph
  FROM f JOIN s ON s.partner_wh_code = f.store JOIN asked a ON f.d BETWEEN a.day - 7 AND a.day - 1 AND f.since <= a.night
  GROUP BY 1, 2, 3, 4, 5 HAVING sum(t) > 0),
sample AS (SELECT *, CASE WHEN opd IS NULL OR opd < 500 THEN 'small' WHEN opd < 1500 THEN 'medium' ELSE 'large' END AS bucket FROM rates WHERE iph > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, day, night, bucket ORDER BY iph) - 1 AS idx, count(*) OVER (PARTITION BY country, day, night, bucket) AS n FROM sample),
cuts AS (
  SELECT country, day, night, bucket, max(n) AS n, max(CASE WHEN idx = round_even(0.1::DOUBLE * (n - 1), 0) THEN iph END) AS p10,
         max(CASE WHEN idx = round_even(0.2::DOUBLE * (n - 1), 0) THEN iph END) AS p20, max(CASE WHEN idx = round_even(0.5::DOUBLE * (n - 1), 0) THEN iph END) AS p50
  FROM ranked GROUP BY 1, 2, 3, 4),
every AS (
  SELECT c.country, a.day, a.night, b.bucket, coalesce(n, 0)::BIGINT AS n, coalesce(p10, 0.0) AS p10, coalesce(p20, 0.0) AS p20, coalesce(p50, 0.0) AS p50
  FROM asked a CROSS JOIN (SELECT DISTINCT country FROM s) c CROSS JOIN (SELECT unnest(['small', 'medium', 'large']) AS bucket) b
  LEFT JOIN cuts ON cuts.country = c.country AND cuts.day = a.day AND cuts.night = a.night AND cuts.bucket = b.bucket),
changes AS (SELECT *, lag((n, p10, p20, p50)) OVER (PARTITION BY country, day, bucket ORDER BY night) AS before FROM every),
versions AS (SELECT * FROM changes WHERE before IS NULL OR before <> (n, p10, p20, p50))
SELECT country, day, bucket, night::TIMESTAMP AT TIME ZONE 'UTC' AS valid_from,
       (lead(night) OVER (PARTITION BY country, day, bucket ORDER BY night))::TIMESTAMP AT TIME ZONE 'UTC' AS valid_to, n, p10, p20, p50
FROM versions
