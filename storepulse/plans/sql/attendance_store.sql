-- Rostered, present and absent staff per store, day and segment.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country, area_name_en FROM stores),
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
seg AS (
  SELECT *, 'overall' AS segment FROM flags
  UNION ALL SELECT *, 'temp' AS segment FROM flags WHERE is_temp
  UNION ALL SELECT *, 'core' AS segment FROM flags WHERE HR_Desig IS NOT NULL AND NOT is_temp),
ppl AS (
  SELECT ds_code, day, segment, employee_id, max(f_present) AS present, max(f_week_off) AS week_off,
         max(f_annual) AS annual, max(f_other_leave) AS other_leave
  FROM seg GROUP BY 1, 2, 3, 4),
cnt AS (
  SELECT ds_code, day, segment, count(*) AS active, sum(present) AS present,
         count(*) - sum(week_off) - sum(annual) - sum(other_leave) AS rostered
  FROM ppl GROUP BY 1, 2, 3)
SELECT st.country, cnt.day, cnt.segment, cnt.ds_code, st.area_name_en AS ds_name, active::BIGINT AS active,
       present::BIGINT AS present, rostered::BIGINT AS rostered,
       greatest(rostered - present, 0)::BIGINT AS absent_count,
       CASE WHEN rostered > 0 THEN ((2 * 1000 * CAST(greatest(rostered - present, 0) AS HUGEINT) + rostered) // (2 * CAST(rostered AS HUGEINT)))::DOUBLE / 10 END AS absent_pct
FROM cnt JOIN st USING (ds_code)
WHERE rostered > 0
