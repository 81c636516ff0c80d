-- @uses app_logs
SELECT msg_id, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date, log_hour
FROM actions
