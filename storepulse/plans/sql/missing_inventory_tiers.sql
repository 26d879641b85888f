-- Missing stock value percent gated (floor 0.1, worst 5) and tiered.
WITH base AS (
@missing_inventory@
),
gated AS (
  SELECT * FROM base WHERE missing_value_pct IS NOT NULL AND missing_value_pct >= 0.1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY missing_value_pct DESC, ds_code ASC) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN missing_value_pct >= 0.3 THEN 3 WHEN missing_value_pct >= 0.2 THEN 2 WHEN missing_value_pct >= 0.1 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 5)
SELECT country, day, ds_code, missing_value_pct, tier FROM tiered WHERE tier IS NOT NULL
