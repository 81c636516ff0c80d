-- @uses app_logs
SELECT log_date, log_hour, count(*)::BIGINT AS dau FROM first_launches GROUP BY log_date, log_hour
