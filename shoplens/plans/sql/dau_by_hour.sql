-- @uses app_logs
SELECT log_hour, count(*)::BIGINT AS dau FROM first_launches WHERE log_date = '{day}' GROUP BY log_hour
