-- @uses db_changes users sales
SELECT dt, user_id, sku_id, CAST(sum(sku_num) AS BIGINT) AS sku_num,
       count(DISTINCT order_id)::BIGINT AS order_count,
       CAST(sum(sku_price * sku_num) AS DECIMAL(38,2)) AS order_amount
FROM sale_detail GROUP BY dt, user_id, sku_id
