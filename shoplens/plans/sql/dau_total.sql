-- @uses app_logs
SELECT count(*)::BIGINT AS dau FROM first_launches WHERE log_date = '{day}'
