-- The three worst alerts per monitor in the 48 hours up to 2026-05-01 00:00 UTC.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY agent ORDER BY tier DESC, drafted_at DESC, id DESC) AS rank
  FROM alert_ledger
  WHERE drafted_at > TIMESTAMPTZ '2026-04-29 00:00:00+00' AND drafted_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00')
SELECT agent, rank::INTEGER AS rank, id, ds_code, sub_tab, tier, metric_value, drafted_at FROM r WHERE rank <= 3
