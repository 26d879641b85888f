-- Complained-of orders and items with nine breakdowns over orders per store and day.
WITH c AS (
  SELECT CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, complain_date AS day, partner_wh_code AS ds_code,
         count(DISTINCT order_nr) AS def_orders, count(*) AS def_items,
         count(*) FILTER (WHERE complain_category = 'fulfilment: missing or wrong item') AS miss_wrong,
         count(*) FILTER (WHERE complain_category = 'delivery: damaged') AS damage,
         count(*) FILTER (WHERE complain_category = 'quality') AS quality,
         count(*) FILTER (WHERE complain_category = 'delivery: late, wrong or missed') AS late_wrong,
         count(*) FILTER (WHERE complain_category = 'content mismatch') AS content_mismatch,
         count(*) FILTER (WHERE complain_category = 'fulfilment: other') AS fulfil_other,
         count(*) FILTER (WHERE complain_reason = 'expired') AS expired,
         count(*) FILTER (WHERE complain_reason IN ('short_shelf_life', 'near_expiry', 'expiring_soon', 'warranty_expiring')) AS near_expiry,
         count(*) FILTER (WHERE complain_reason IN ('not_fresh', 'mould', 'bad_quality', 'foreign_object', 'pests', 'insects')
                          AND lower(minutes_category_new) IN ('milk', 'dairy & eggs')) AS dairy_quality
  FROM complaints GROUP BY 1, 2, 3),
o AS (SELECT store AS ds_code, date AS day, sum(total_orders) AS orders FROM picking GROUP BY 1, 2)
SELECT c.country, c.day, c.ds_code, def_orders::BIGINT AS def_orders, def_items::BIGINT AS def_items,
       miss_wrong::BIGINT AS miss_wrong, damage::BIGINT AS damage, quality::BIGINT AS quality,
       late_wrong::BIGINT AS late_wrong, content_mismatch::BIGINT AS content_mismatch,
       fulfil_other::BIGINT AS fulfil_other, expired::BIGINT AS expired, near_expiry::BIGINT AS near_expiry,
       dairy_quality::BIGINT AS dairy_quality, orders::BIGINT AS orders,
       CASE WHEN orders > 0 THEN ((2 * 100000 * CAST(def_orders AS HUGEINT) + orders) // (2 * CAST(orders AS HUGEINT)))::DOUBLE / 1000 END AS defect_rate_pct
FROM c JOIN o USING (ds_code, day)
WHERE orders > 0
