-- Hourly series of every dashboard metric, and the requested one for a day and the day before.
metric_series AS (
  SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value
  FROM first_launches GROUP BY log_date, log_hour
  UNION ALL
  SELECT 'new_mid', log_date, log_hour, CAST(count(*) AS DOUBLE)
  FROM device_firsts GROUP BY log_date, log_hour
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS DOUBLE)
  FROM valid_orders GROUP BY create_date, create_hour
),
report_hours AS (
  SELECT hour,
         sum(value) FILTER (WHERE day = '{day}') AS today,
         sum(value) FILTER (WHERE day = '{yesterday}') AS yesterday
  FROM metric_series
  WHERE metric = '{metric}' AND day IN ('{day}', '{yesterday}')
  GROUP BY hour
)
