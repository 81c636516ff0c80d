-- @uses db_changes
SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS amount
FROM valid_orders WHERE create_date = '{day}' GROUP BY create_hour
