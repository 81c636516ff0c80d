-- @uses app_logs
SELECT * FROM first_launches
