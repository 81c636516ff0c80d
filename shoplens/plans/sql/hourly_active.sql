-- @uses app_logs
SELECT log_date, log_hour, count(DISTINCT mid)::BIGINT AS devices FROM launches GROUP BY log_date, log_hour
