-- @uses app_logs
WITH daily AS (SELECT log_date AS day, count(*)::BIGINT AS value FROM first_launches GROUP BY log_date)
SELECT d.day, d.value,
       CASE WHEN p.value IS NULL OR p.value = 0 THEN NULL
            ELSE 100.0 * (d.value - p.value) / p.value END::DOUBLE AS pct_change
FROM daily d
LEFT JOIN daily p ON p.day = strftime(CAST(d.day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
