-- @uses app_logs db_changes
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(DISTINCT mid) FROM launches WHERE log_date = '{day}') AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', '新增用户',
       CAST((SELECT count(*) FROM device_firsts WHERE log_date = '{day}') AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       CAST((SELECT sum(total_amount) FROM valid_orders WHERE create_date = '{day}') AS DOUBLE)
