-- @uses app_logs
SELECT * FROM first_launches WHERE log_date = '{day}'
