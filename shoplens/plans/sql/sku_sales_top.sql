-- @uses db_changes users sales
SELECT dt, CAST(rank AS INTEGER) AS rank, sku_id, sku_name, quantity
FROM (SELECT dt, sku_id, max(sku_name) AS sku_name, CAST(sum(sku_num) AS BIGINT) AS quantity,
             row_number() OVER (PARTITION BY dt ORDER BY sum(sku_num) DESC NULLS LAST,
                                try_cast(sku_id AS BIGINT) NULLS LAST, sku_id) AS rank
      FROM sale_detail GROUP BY dt, sku_id)
WHERE rank <= 10
