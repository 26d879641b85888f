-- Skipped items over picked items per country and day.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
s AS (SELECT st.country, CAST(timezone('UTC', date_) AS DATE) AS day, sum(items) AS skipped FROM skips JOIN st ON skips.partner_wh_code = st.ds_code GROUP BY 1, 2),
p AS (SELECT st.country, date AS day, sum(outbound_qty) AS picked FROM picking JOIN st ON picking.store = st.ds_code GROUP BY 1, 2),
j AS (SELECT coalesce(s.country, p.country) AS country, coalesce(s.day, p.day) AS day,
             coalesce(skipped, 0)::BIGINT AS skipped, coalesce(picked, 0)::BIGINT AS picked
      FROM s FULL OUTER JOIN p ON s.country = p.country AND s.day = p.day)
SELECT country, day, skipped, picked, CASE WHEN picked > 0 THEN ((2 * 100000 * CAST(skipped AS HUGEINT) + picked) // (2 * CAST(picked AS HUGEINT)))::DOUBLE / 1000 END AS value FROM j
