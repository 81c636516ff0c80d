-- @uses app_logs db_changes reports
SELECT h.hour, CAST(coalesce(r.today, 0) AS DOUBLE) AS today,
       CAST(coalesce(r.yesterday, 0) AS DOUBLE) AS yesterday
FROM (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24)) h
LEFT JOIN report_hours r ON r.hour = h.hour
