-- Aged putaway backlog gated (floor 10, worst 10) and tiered.
WITH base AS (
@putaway_sla_breach@
),
gated AS (
  SELECT * FROM base WHERE breach_qty IS NOT NULL AND breach_qty >= 10),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY breach_qty DESC, ds_code ASC, storage_class ASC) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN breach_qty >= 50 THEN 3 WHEN breach_qty >= 25 THEN 2 WHEN breach_qty >= 10 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 10)
SELECT country, day, ds_code, storage_class, breach_qty, tier FROM tiered WHERE tier IS NOT NULL
