-- @uses users
SELECT * FROM current_users
