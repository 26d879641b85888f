-- Absence among rostered staff per country and day, each person counted once across stores.
WITH st AS (SELECT DISTINCT partner_wh_code AS ds_code, CASE lower(trim(country_code)) WHEN 'are' THEN 'ae' WHEN 'sau' THEN 'sa' WHEN 'egy' THEN 'eg' WHEN 'bhr' THEN 'bh' ELSE lower(trim(country_code)) END AS country FROM stores),
a AS (SELECT st.country, created_date AS day, employee_id, punch_status FROM attendance JOIN st ON attendance.wh_code = st.ds_code WHERE employee_id IS NOT NULL),
p AS (SELECT country, day, employee_id,
             max((punch_status IN ('Punched Properly', 'Single Punch'))::INT) AS present,
             max((punch_status = 'Week Off')::INT) AS week_off,
             max((punch_status = 'Annual Leave')::INT) AS annual,
             max((ends_with(lower(punch_status), 'leave') AND punch_status <> 'Annual Leave')::INT) AS other_leave
      FROM a GROUP BY 1, 2, 3),
c AS (SELECT country, day, count(*) - sum(coalesce(week_off, 0)) - sum(coalesce(annual, 0)) - sum(coalesce(other_leave, 0)) AS rostered,
             sum(coalesce(present, 0)) AS present FROM p GROUP BY 1, 2)
SELECT country, day, rostered::BIGINT AS rostered, present::BIGINT AS present, greatest(rostered - present, 0)::BIGINT AS absent,
       CASE WHEN rostered > 0 THEN ((2 * 1000 * CAST(greatest(rostered - present, 0) AS HUGEINT) + rostered) // (2 * CAST(rostered AS HUGEINT)))::DOUBLE / 10 END AS value FROM c
