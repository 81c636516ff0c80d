-- @uses app_logs
SELECT * FROM device_firsts
