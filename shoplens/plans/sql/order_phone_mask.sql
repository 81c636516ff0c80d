-- @uses db_changes
SELECT id,
       CASE WHEN length(consignee_tel) >= 7 THEN replace(consignee_tel, substr(consignee_tel, 4, 4), '****') END AS by_value,
       CASE WHEN length(consignee_tel) >= 7 THEN substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) END AS by_position
FROM valid_orders
