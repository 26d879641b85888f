-- Items put away per hour, worker and store-day.
WITH u AS (
@country_union@
)
SELECT country, day, ds_code, id_user, coalesce(sum(completed_count), 0)::BIGINT AS inbound_qty, coalesce(sum(total_sec), 0)::BIGINT AS inbound_time,
       3600.0::DOUBLE * coalesce(sum(completed_count), 0)::DOUBLE / sum(total_sec)::DOUBLE AS iph
FROM u WHERE id_user IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING sum(total_sec) > 0
