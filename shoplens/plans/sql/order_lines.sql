-- @uses db_changes
SELECT * FROM order_lines
