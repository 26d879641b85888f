-- Store skip percent gated (2 skips, floor 0.1, worst 5) and tiered.
WITH base AS (
@skip_rate_store@
),
gated AS (
  SELECT * FROM base WHERE skip_pct IS NOT NULL AND coalesce(skips, 0) >= 2 AND skip_pct >= 0.1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY skip_pct DESC, ds_code ASC) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN skip_pct >= 0.2 THEN 3 WHEN skip_pct >= 0.15 THEN 2 WHEN skip_pct >= 0.1 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 5)
SELECT country, day, ds_code, skip_pct, skips, tier FROM tiered WHERE tier IS NOT NULL
