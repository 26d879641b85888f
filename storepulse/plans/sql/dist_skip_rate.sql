-- Store-day skip percent to four places.
WITH base AS (
@skip_rate_store@
)
SELECT country, day, ds_code, CASE WHEN picked > 0 THEN ((2 * 1000000 * CAST(skips AS HUGEINT) + picked) // (2 * CAST(picked AS HUGEINT)))::DOUBLE / 10000 END AS value FROM base
