-- @uses app_logs
SELECT DISTINCT log_date, mid FROM launches
