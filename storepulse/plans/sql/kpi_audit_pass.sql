-- Percent of stores whose newest scored audit passes, per country.
WITH a AS (
@audit_scores@
),
c AS (SELECT country, count(*) AS stores, count(*) FILTER (WHERE score1 >= 0.85) AS passing FROM a GROUP BY 1)
SELECT country, stores, passing, CASE WHEN stores > 0 THEN ((2 * 1000 * CAST(passing AS HUGEINT) + stores) // (2 * CAST(stores AS HUGEINT)))::DOUBLE / 10 END AS value FROM c
