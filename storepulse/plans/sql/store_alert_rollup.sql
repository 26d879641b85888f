-- All logged alerts of each store consolidated to one row.
SELECT ds_code, count(*) AS alerts, max(tier) AS max_tier, count(*) FILTER (WHERE tier = 3) AS tier3_alerts,
       list_sort(list_distinct(list(agent) FILTER (WHERE agent IS NOT NULL))) AS monitors,
       min(drafted_at) AS first_at, max(drafted_at) AS last_at
FROM alert_ledger GROUP BY ds_code
