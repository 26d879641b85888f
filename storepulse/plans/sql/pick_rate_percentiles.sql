-- Exact percentiles of store-day pick rates per country (sorted value at round_half_even(p/100*(n-1))).
WITH base AS (
@pick_rate_store@
),
r AS (
  SELECT country, iph, row_number() OVER (PARTITION BY country ORDER BY iph) - 1 AS idx,
         count(*) OVER (PARTITION BY country) AS n
  FROM base WHERE iph IS NOT NULL)
SELECT country, max(n)::BIGINT AS n, max(CASE WHEN idx = round_even(0.05::DOUBLE * (n - 1), 0) THEN iph END) AS p5, max(CASE WHEN idx = round_even(0.1::DOUBLE * (n - 1), 0) THEN iph END) AS p10, max(CASE WHEN idx = round_even(0.2::DOUBLE * (n - 1), 0) THEN iph END) AS p20, max(CASE WHEN idx = round_even(0.5::DOUBLE * (n - 1), 0) THEN iph END) AS p50, max(CASE WHEN idx = round_even(0.75::DOUBLE * (n - 1), 0) THEN iph END) AS p75, max(CASE WHEN idx = round_even(0.9::DOUBLE * (n - 1), 0) THEN iph END) AS p90, max(CASE WHEN idx = round_even(0.95::DOUBLE * (n - 1), 0) THEN iph END) AS p95, max(CASE WHEN idx = round_even(0.99::DOUBLE * (n - 1), 0) THEN iph END) AS p99
FROM r GROUP BY 1
