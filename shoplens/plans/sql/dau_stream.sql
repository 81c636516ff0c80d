-- @uses app_logs
SELECT mid, log_date, log_hour, uid, appid, area, os, ch, type, vs, ts FROM first_launches
