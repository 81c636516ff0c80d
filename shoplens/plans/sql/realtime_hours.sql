-- @uses app_logs db_changes reports
SELECT hour, today, yesterday FROM report_hours
