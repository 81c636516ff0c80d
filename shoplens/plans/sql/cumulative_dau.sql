-- @uses app_logs
SELECT log_date, log_hour,
       sum(dau) OVER (PARTITION BY log_date ORDER BY log_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS dau
FROM (SELECT log_date, log_hour, count(*) AS dau FROM first_launches GROUP BY log_date, log_hour)
