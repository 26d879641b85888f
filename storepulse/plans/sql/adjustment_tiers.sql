-- The five stores with the largest adjustments per country and day, by percent and value.
WITH base AS (
@adjustment_rate@
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY adj_pct DESC, ds_code) AS rn FROM base WHERE adj_pct >= 0.1),
t AS (
  SELECT country, day, ds_code, adj_pct, adj_value,
         CAST(CASE WHEN adj_pct >= 0.5 AND adj_value >= 2000 THEN 3 WHEN adj_pct >= 0.25 AND adj_value >= 1000 THEN 2 WHEN adj_value >= 500 THEN 1 END AS INTEGER) AS tier
  FROM ranked WHERE rn <= 5)
SELECT * FROM t WHERE tier IS NOT NULL
