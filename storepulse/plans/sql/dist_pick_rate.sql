-- Unrounded store-day picking rate.
WITH base AS (
@pick_rate_store@
)
SELECT country, day, ds_code, iph AS value FROM base
