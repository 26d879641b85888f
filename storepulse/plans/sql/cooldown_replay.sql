-- The alerts a 48-hour cooldown would leave: per key, walk from the first candidate to the first one at least 48 hours after the last emitted.
WITH RECURSIVE c AS (
  SELECT id, row_key, tier, drafted_at, row_number() OVER (PARTITION BY row_key ORDER BY drafted_at, id) AS rn
  FROM alert_ledger WHERE row_key IS NOT NULL AND drafted_at IS NOT NULL),
nx AS (
  SELECT a.id, (SELECT b.id FROM c b WHERE b.row_key = a.row_key AND b.drafted_at >= a.drafted_at + INTERVAL 48 HOUR
                ORDER BY b.drafted_at, b.id LIMIT 1) AS nxt
  FROM c a),
walk(id) AS (
  SELECT id FROM c WHERE rn = 1
  UNION ALL
  SELECT nx.nxt FROM walk JOIN nx ON walk.id = nx.id WHERE nx.nxt IS NOT NULL)
SELECT c.id, c.row_key, c.tier, c.drafted_at FROM c WHERE c.id IN (SELECT id FROM walk)
