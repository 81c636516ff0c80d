-- @uses app_logs alerts
SELECT mid, to_timestamp(end_slot * 5) AS window_end, uids, item_ids
FROM window_profiles WHERE len(uids) >= 3 AND NOT clicked
