-- @uses app_logs db_changes
WITH zone AS (
  SELECT CASE WHEN '{tz}' SIMILAR TO '[+-].*' THEN 'GMT{tz}' ELSE '{tz}' END AS tz
),
local_launches AS (
  SELECT mid, timezone(tz, received_at) AS moment FROM launches, zone
),
local_orders AS (
  SELECT total_amount, timezone(tz, timezone('UTC', try_cast(create_time AS TIMESTAMP))) AS moment FROM valid_orders, zone
),
figures AS (
  SELECT 'dau' AS metric, min(moment) AS moment, 1.0 AS value FROM local_launches GROUP BY mid, moment::DATE
  UNION ALL SELECT 'new_mid', min(moment), 1.0 FROM local_launches GROUP BY mid
  UNION ALL SELECT 'order_amount', moment, total_amount FROM local_orders WHERE moment IS NOT NULL
)
SELECT metric, strftime(moment, '%Y-%m-%d') AS day, strftime(moment, '%H') AS hour, sum(value)::DOUBLE AS value
FROM figures GROUP BY ALL
