-- @uses db_changes
SELECT CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount FROM valid_orders WHERE create_date = '{day}'
