-- Store-day defect percent to four places.
WITH base AS (
@defect_rate@
)
SELECT country, day, ds_code, CASE WHEN orders > 0 THEN ((2 * 1000000 * CAST(def_orders AS HUGEINT) + orders) // (2 * CAST(orders AS HUGEINT)))::DOUBLE / 10000 END AS value FROM base
