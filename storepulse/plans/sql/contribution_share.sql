-- Each store's share of its country's skipped items per day.
WITH base AS (
@skip_rate_store@
),
tot AS (SELECT *, sum(skips) OVER (PARTITION BY country, day) AS total FROM base)
SELECT country, day, ds_code, skips, CASE WHEN total > 0 THEN ((2 * 10000 * CAST(coalesce(skips, 0) AS HUGEINT) + total) // (2 * CAST(total AS HUGEINT)))::DOUBLE / 100 END AS share_pct FROM tot
