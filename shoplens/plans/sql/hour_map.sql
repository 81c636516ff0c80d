-- @uses app_logs db_changes reports
SELECT coalesce(map_from_entries(list({'k': hour, 'v': today}) FILTER (WHERE today IS NOT NULL)), MAP {}) AS today,
       coalesce(map_from_entries(list({'k': hour, 'v': yesterday}) FILTER (WHERE yesterday IS NOT NULL)), MAP {}) AS yesterday
FROM report_hours
