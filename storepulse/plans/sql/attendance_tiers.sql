-- Absence gated (floor 3, worst 200) and tiered per country, day and segment.
WITH base AS (
@attendance_store@
),
gated AS (
  SELECT * FROM base WHERE absent_pct IS NOT NULL AND absent_pct >= 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, day, segment ORDER BY absent_pct DESC, ds_code ASC) AS rn FROM gated),
tiered AS (
  SELECT *, CAST(CASE WHEN absent_pct >= 8 OR absent_count >= 10 THEN 3 WHEN absent_pct >= 5 OR absent_count >= 5 THEN 2 WHEN absent_pct >= 3 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 200)
SELECT country, day, segment, ds_code, absent_pct, absent_count, tier FROM tiered WHERE tier IS NOT NULL
