-- @uses db_changes users sales
SELECT * EXCLUDE (terms) FROM sale_matches
