-- @uses app_logs alerts
SELECT mid, to_timestamp(end_slot * 5) AS window_end, uids, item_ids, events, clicked
FROM window_profiles
