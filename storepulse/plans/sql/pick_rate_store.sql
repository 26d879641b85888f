-- Store-day picking volumes and unrounded items per hour.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
agg AS (
  SELECT store AS ds_code, date AS day, sum(total_orders) AS opd, sum(outbound_qty) AS qty,
         sum(outbound_time_picking) AS secs, count(DISTINCT Employee_ID) AS jobs
  FROM picking GROUP BY 1, 2)
SELECT st.country, agg.day, agg.ds_code, opd::BIGINT AS opd, qty::BIGINT AS outbound_qty,
       secs::BIGINT AS outbound_time, (3600 * qty)::DOUBLE / secs::DOUBLE AS iph, jobs::BIGINT AS jobs
FROM agg JOIN st USING (ds_code)
WHERE secs > 0
