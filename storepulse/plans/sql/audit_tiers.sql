-- Latest audits tiered by score and recent failures.
WITH base AS (
@audit_scores@
),
t AS (
  SELECT country, ds_code, audit_date, score1, fails_in_4w,
         CAST(CASE WHEN score1 < 0.85 OR fails_in_4w >= 3 THEN 3
                   WHEN score1 < 0.90 OR fails_in_4w = 2 THEN 2
                   WHEN score1 < 0.95 OR fails_in_4w = 1 THEN 1 END AS INTEGER) AS tier
  FROM base)
SELECT * FROM t WHERE tier IS NOT NULL
