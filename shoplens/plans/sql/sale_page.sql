-- @uses db_changes users sales
SELECT * EXCLUDE (terms), count(*) OVER () AS total
FROM sale_matches
ORDER BY try_cast(order_detail_id AS BIGINT) NULLS LAST, order_detail_id
LIMIT {size} OFFSET ({page} - 1) * {size}
