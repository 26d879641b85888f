-- The fifty newest alerts logged in the 48 hours up to 2026-05-01 00:00 UTC, with the payload's store name.
SELECT id, agent, sub_tab, ds_code, row_key, tier, metric_name, metric_value, drafted_at, status,
       CASE WHEN json_valid(payload_json) THEN payload_json ->> 'ds_name' END AS ds_name
FROM alert_ledger
WHERE drafted_at > TIMESTAMPTZ '2026-04-29 00:00:00+00' AND drafted_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
ORDER BY drafted_at DESC, id DESC
LIMIT 50
