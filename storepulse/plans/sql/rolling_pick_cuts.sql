-- p10, p20 and p50 of positive store-day pick rates over the seven days before each report day, per volume bucket.
WITH rates AS (
@pick_rate_store@
),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-08', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
countries AS (SELECT DISTINCT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
buckets AS (SELECT unnest(['small', 'medium', 'large']) AS bucket),
sample AS (
  SELECT r.country, d.day, CASE WHEN opd IS NULL OR opd < 500 THEN 'small' WHEN opd < 1500 THEN 'medium' ELSE 'large' END AS bucket, r.iph
  FROM rates r JOIN days d ON r.day BETWEEN d.day - 7 AND d.day - 1
  WHERE r.iph > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day, bucket ORDER BY iph) - 1 AS idx,
         count(*) OVER (PARTITION BY country, day, bucket) AS n
  FROM sample),
cuts AS (
  SELECT country, day, bucket, max(n) AS n, max(CASE WHEN idx = round_even(0.1::DOUBLE * (n - 1), 0) THEN iph END) AS p10, max(CASE WHEN idx = round_even(0.2::DOUBLE * (n - 1), 0) THEN iph END) AS p20, max(CASE WHEN idx = round_even(0.5::DOUBLE * (n - 1), 0) THEN iph END) AS p50
  FROM ranked GROUP BY 1, 2, 3)
SELECT c.country, d.day, b.bucket, coalesce(cuts.n, 0)::BIGINT AS n, coalesce(cuts.p10, 0.0) AS p10,
       coalesce(cuts.p20, 0.0) AS p20, coalesce(cuts.p50, 0.0) AS p50
FROM countries c CROSS JOIN days d CROSS JOIN buckets b
LEFT JOIN cuts ON cuts.country = c.country AND cuts.day = d.day AND cuts.bucket = b.bucket
