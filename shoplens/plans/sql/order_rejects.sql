-- @uses db_changes
SELECT DISTINCT entry_id, row_index, id, reason FROM order_images_checked WHERE reason IS NOT NULL
