-- @uses app_logs
SELECT log_date, area, os, ch, vs, count(*)::BIGINT AS dau FROM first_launches GROUP BY log_date, area, os, ch, vs
