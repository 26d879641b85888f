-- Pickers gated by skipped items (floor 3, worst 10) and tiered.
WITH base AS (
@skips_by_picker@
),
gated AS (
  SELECT * FROM base WHERE skips IS NOT NULL AND skips >= 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY skips DESC, ds_code ASC, picker ASC NULLS LAST) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN skips >= 20 THEN 3 WHEN skips >= 10 THEN 2 WHEN skips >= 3 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 10)
SELECT country, day, ds_code, picker, skips, tier FROM tiered WHERE tier IS NOT NULL
