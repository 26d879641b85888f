-- Items put away per hour and store-day, over all sessions.
WITH u AS (
@country_union@
)
SELECT country, day, ds_code, coalesce(sum(completed_count), 0)::BIGINT AS inbound_qty, coalesce(sum(total_sec), 0)::BIGINT AS inbound_time,
       3600.0::DOUBLE * coalesce(sum(completed_count), 0)::DOUBLE / sum(total_sec)::DOUBLE AS iph, count(DISTINCT id_user) AS jobs
FROM u GROUP BY 1, 2, 3 HAVING sum(total_sec) > 0
