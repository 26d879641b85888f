-- Core staff absent for reasons other than leave, per store and day.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
rows AS (
  SELECT wh_code AS ds_code, created_date AS day, employee_id, punch_status AS s, HR_Desig,
         coalesce(contains(upper(HR_Desig), 'TEMP'), false) AS is_temp
  FROM attendance WHERE employee_id IS NOT NULL),
flags AS (
  SELECT *,
         CASE WHEN s IN ('Punched Properly', 'Single Punch') THEN 1 ELSE 0 END AS f_present,
         CASE WHEN s = 'Week Off' THEN 1 ELSE 0 END AS f_week_off,
         CASE WHEN s = 'Annual Leave' THEN 1 ELSE 0 END AS f_annual,
         CASE WHEN suffix(lower(s), 'leave') AND s <> 'Annual Leave' THEN 1 ELSE 0 END AS f_other_leave,
         CASE WHEN s IS NOT NULL AND s <> 'Punched Properly' AND s <> 'Week Off' AND NOT suffix(lower(s), 'leave')
              THEN 1 ELSE 0 END AS f_absent_other
  FROM rows),
ppl AS (
  SELECT ds_code, day, employee_id, max(f_week_off) AS week_off, max(f_annual) AS annual,
         max(f_other_leave) AS other_leave, max(f_absent_other) AS absent_other
  FROM flags WHERE HR_Desig IS NOT NULL AND NOT is_temp GROUP BY 1, 2, 3),
cnt AS (
  SELECT ds_code, day, count(*) - sum(week_off) - sum(annual) - sum(other_leave) AS rostered,
         sum(absent_other) AS absent_other
  FROM ppl GROUP BY 1, 2)
SELECT st.country, cnt.day, cnt.ds_code, rostered::BIGINT AS rostered, absent_other::BIGINT AS absent_other,
       CASE WHEN rostered > 0 THEN ((2 * 10000 * CAST(absent_other AS HUGEINT) + rostered) // (2 * CAST(rostered AS HUGEINT)))::DOUBLE / 100 END AS value
FROM cnt JOIN st USING (ds_code)
WHERE rostered > 0
