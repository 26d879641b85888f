-- Tier-3 alerts per monitor and UTC day for the week ending 2026-04-30; empty days show 0.
WITH agents AS (SELECT DISTINCT agent FROM alert_ledger WHERE agent IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-04-24', DATE '2026-04-30', INTERVAL 1 DAY) t(d)),
c AS (SELECT agent, CAST(timezone('UTC', drafted_at) AS DATE) AS day, count(*) AS n FROM alert_ledger WHERE tier = 3 GROUP BY 1, 2)
SELECT a.agent, d.day, coalesce(c.n, 0)::BIGINT AS tier3_alerts
FROM agents a CROSS JOIN days d LEFT JOIN c ON c.agent = a.agent AND c.day = d.day
