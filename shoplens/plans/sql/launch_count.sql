-- @uses app_logs
SELECT log_date, count(*)::BIGINT AS launches FROM launches GROUP BY log_date
