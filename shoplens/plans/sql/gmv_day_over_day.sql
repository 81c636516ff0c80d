-- @uses db_changes
WITH daily AS (
  SELECT create_date AS day, CAST(sum(total_amount) AS DECIMAL(26,2)) AS value
  FROM valid_orders GROUP BY create_date
)
SELECT d.day, d.value,
       CASE WHEN p.value IS NULL OR p.value = 0 THEN NULL
            ELSE CAST(d.value - p.value AS DOUBLE) * 100.0 / CAST(p.value AS DOUBLE) END AS pct_change
FROM daily d
LEFT JOIN daily p ON p.day = strftime(CAST(d.day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
