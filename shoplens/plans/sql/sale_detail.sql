-- @uses db_changes users sales
SELECT * FROM sale_detail
