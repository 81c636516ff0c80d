-- @uses db_changes
SELECT o.create_date, o.province_id, p.name AS province_name, o.orders, o.amount
FROM (SELECT create_date, province_id, count(*)::BIGINT AS orders,
             CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount
      FROM valid_orders GROUP BY create_date, province_id) o
LEFT JOIN base_province p ON CAST(p.id AS VARCHAR) = o.province_id
