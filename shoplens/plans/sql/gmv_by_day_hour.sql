-- @uses db_changes
SELECT create_date, create_hour, count(*)::BIGINT AS orders, CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount
FROM valid_orders GROUP BY create_date, create_hour
