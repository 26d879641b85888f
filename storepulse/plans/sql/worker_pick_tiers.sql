-- Pickers with 50 items or more, below the rolling store cuts of the bucket that their own orders fall in.
WITH rates AS (
@pick_rate_worker@
),
cuts AS (
@rolling_pick_cuts@
),
r AS (
  SELECT country, day, ds_code, employee_id, CASE WHEN opd IS NULL OR opd < 500 THEN 'small' WHEN opd < 1500 THEN 'medium' ELSE 'large' END AS bucket, outbound_qty,
         ((2 * 36000 * CAST(outbound_qty AS HUGEINT) + outbound_time) // (2 * CAST(outbound_time AS HUGEINT)))::DOUBLE / 10 AS iph
  FROM rates WHERE day BETWEEN DATE '2026-03-08' AND DATE '2026-04-30' AND outbound_qty >= 50),
t AS (
  SELECT r.*, CAST(CASE WHEN p10 > 0 AND r.iph < p10 THEN 3 WHEN p20 > 0 AND r.iph < p20 THEN 2 WHEN p50 > 0 AND r.iph < p50 THEN 1 END AS INTEGER) AS tier
  FROM r JOIN cuts ON cuts.country = r.country AND cuts.day = r.day AND cuts.bucket = r.bucket)
SELECT * FROM t WHERE tier IS NOT NULL
