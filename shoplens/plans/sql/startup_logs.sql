-- @uses app_logs
SELECT msg_id, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM launches
