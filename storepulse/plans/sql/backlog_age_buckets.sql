-- Pending putaway items by age band per store and day.
SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, date AS day, ds_code,
       coalesce(sum(CASE WHEN ageing_in_mins BETWEEN 0 AND 180 THEN items_pending END), 0)::BIGINT AS age_0_3h,
       coalesce(sum(CASE WHEN ageing_in_mins > 180 AND ageing_in_mins <= 360 THEN items_pending END), 0)::BIGINT AS age_3_6h,
       coalesce(sum(CASE WHEN ageing_in_mins > 360 THEN items_pending END), 0)::BIGINT AS age_over_6h,
       coalesce(sum(items_pending), 0)::BIGINT AS total_pending
FROM backlog
GROUP BY 1, 2, 3
