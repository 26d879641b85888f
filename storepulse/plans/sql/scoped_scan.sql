-- Picking rows of the ae stores dated 2026-04-24 to 2026-04-30.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores)
SELECT p.store, p.date, p.Employee_ID, p.user_name, p.designation, p.total_orders, p.outbound_qty,
       p.outbound_time_picking, p.loaded_at, st.country
FROM picking p JOIN st ON p.store = st.ds_code
WHERE st.country = 'ae' AND p.date BETWEEN DATE '2026-04-24' AND DATE '2026-04-30'
