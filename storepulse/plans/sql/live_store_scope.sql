-- Attendance rows of stores live in the directory.
SELECT * FROM attendance
WHERE wh_code IN (SELECT partner_wh_code FROM stores WHERE lower(trim(ds_status)) = 'live')
