-- Distinct complained-of orders over all orders per country and day.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
d AS (SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, complain_date AS day, count(DISTINCT order_nr) AS defective_orders FROM complaints GROUP BY 1, 2),
o AS (SELECT st.country, date AS day, sum(total_orders) AS orders FROM picking JOIN st ON picking.store = st.ds_code GROUP BY 1, 2),
j AS (SELECT coalesce(d.country, o.country) AS country, coalesce(d.day, o.day) AS day,
             coalesce(defective_orders, 0)::BIGINT AS defective_orders, coalesce(orders, 0)::BIGINT AS orders
      FROM d FULL OUTER JOIN o ON d.country = o.country AND d.day = o.day)
SELECT country, day, defective_orders, orders, CASE WHEN orders > 0 THEN ((2 * 100000 * CAST(defective_orders AS HUGEINT) + orders) // (2 * CAST(orders AS HUGEINT)))::DOUBLE / 1000 END AS value FROM j
