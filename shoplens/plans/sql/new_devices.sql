-- @uses app_logs
SELECT log_date, log_hour, count(*)::BIGINT AS new_devices FROM device_firsts GROUP BY log_date, log_hour
