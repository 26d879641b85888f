-- Store FEFO breach percent gated (3 breached, floor 0.3, worst 5) and tiered.
WITH base AS (
@fefo_rate@
),
gated AS (
  SELECT * FROM base WHERE fefo_pct_orders IS NOT NULL AND coalesce(skus_breached, 0) >= 3 AND fefo_pct_orders >= 0.3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY fefo_pct_orders DESC, ds_code ASC) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN fefo_pct_orders >= 1.0 THEN 3 WHEN fefo_pct_orders >= 0.5 THEN 2 WHEN fefo_pct_orders >= 0.3 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 5)
SELECT country, day, ds_code, fefo_pct_orders, skus_breached, tier FROM tiered WHERE tier IS NOT NULL
