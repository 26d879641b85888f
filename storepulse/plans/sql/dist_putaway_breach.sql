-- Aged putaway items per store and class summed over the eight days ending 2026-04-30.
WITH base AS (
@putaway_sla_breach@
)
SELECT country, ds_code, storage_class, sum(breach_qty)::BIGINT AS value
FROM base
WHERE day BETWEEN DATE '2026-04-23' AND DATE '2026-04-30' AND breach_qty > 0
GROUP BY 1, 2, 3
