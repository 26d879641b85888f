-- Store defect rates gated (3 orders, floor 0.5, worst 5) and tiered.
WITH base AS (
@defect_rate@
),
gated AS (
  SELECT * FROM base WHERE defect_rate_pct IS NOT NULL AND coalesce(def_orders, 0) >= 3 AND defect_rate_pct >= 0.5),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY defect_rate_pct DESC, ds_code ASC) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN defect_rate_pct >= 0.8 THEN 3 WHEN defect_rate_pct >= 0.6 THEN 2 WHEN defect_rate_pct >= 0.5 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 5)
SELECT country, day, ds_code, defect_rate_pct, def_orders, tier FROM tiered WHERE tier IS NOT NULL
