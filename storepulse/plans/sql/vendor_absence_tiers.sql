-- Temp staff by vendor: first by the account of their name, then by the capitals of their id; own staff (143) goes.
WITH s AS (SELECT DISTINCT partner_wh_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
e AS (SELECT *, TRY_CAST(trim(id_vendor) AS BIGINT) AS vid FROM staffing_export WHERE is_active),
names AS (SELECT lower(trim(first_name || ' ' || last_name)) AS k, min(vid) AS vid FROM e WHERE record = 'worker' AND vid IS NOT NULL GROUP BY 1),
codes AS (SELECT shortcode[1:3] AS k, min(vid) AS vid FROM e WHERE record = 'vendor' AND vendor_type = 'external' AND vid IS NOT NULL GROUP BY 1),
rows_ AS (
  SELECT s.country, created_date AS day, coalesce(names.vid, codes.vid) AS id_vendor, wh_code, employee_id, punch_status AS p
  FROM attendance a JOIN s ON s.partner_wh_code = a.wh_code
  LEFT JOIN names ON names.k = lower(trim(a.name))
  LEFT JOIN codes ON codes.k = regexp_extract(a.employee_id, '^([A-Z]+)', 1)
  WHERE upper(HR_Desig) LIKE '%TEMP%'),
v AS (SELECT * FROM rows_ WHERE id_vendor <> 143),
hit AS (SELECT country, day, id_vendor, count(DISTINCT wh_code) AS stores_affected FROM v GROUP BY 1, 2, 3),
people AS (
  SELECT country, day, id_vendor, employee_id,
         max(coalesce(p IN ('Punched Properly', 'Single Punch'), false)::INT) AS here, max(coalesce(p = 'Week Off', false)::INT) AS off,
         max(coalesce(p = 'Annual Leave', false)::INT) AS annual, max(coalesce(lower(p) LIKE '%leave' AND p <> 'Annual Leave', false)::INT) AS other
  FROM v WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3, 4),
c AS (
  SELECT country, day, id_vendor, (count(*) - sum(off) - sum(annual) - sum(other))::BIGINT AS rostered, sum(here)::BIGINT AS present
  FROM people GROUP BY 1, 2, 3),
m AS (SELECT *, greatest(rostered - present, 0) AS absent_count, ((2000 * greatest(rostered - present, 0) + rostered) // (2 * rostered))::DOUBLE / 10 AS absent_pct FROM c WHERE rostered > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY absent_pct DESC, id_vendor) AS rn FROM m WHERE absent_pct >= 3)
SELECT r.country, r.day, r.id_vendor, stores_affected, rostered, present, absent_count, absent_pct,
       CAST(CASE WHEN absent_pct >= 8 OR absent_count >= 10 THEN 3 WHEN absent_pct >= 5 OR absent_count >= 5 THEN 2 ELSE 1 END AS INTEGER) AS tier
FROM r JOIN hit USING (country, day, id_vendor) WHERE rn <= 200
