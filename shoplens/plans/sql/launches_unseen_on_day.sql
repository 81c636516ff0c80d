-- @uses app_logs
WITH threshold AS (
  SELECT min(msg_id) AS m FROM app_logs
  WHERE received_at >= CAST('{day} 12:00:00+00' AS TIMESTAMPTZ)
),
seen AS (
  SELECT DISTINCT mid FROM launches, threshold WHERE log_date = '{day}' AND msg_id < threshold.m
)
SELECT msg_id, mid, log_date, log_hour, ts
FROM launches, threshold
WHERE msg_id >= threshold.m AND mid NOT IN (SELECT mid FROM seen)
