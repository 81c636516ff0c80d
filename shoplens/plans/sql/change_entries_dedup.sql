-- @uses db_changes
SELECT entry_id, log_file, log_pos, executed_at, entry_type, db_name, table_name, event_type,
       row_number() OVER (ORDER BY log_file, log_pos, entry_id) AS seq
FROM entries
