-- @uses db_changes
SELECT entry_id, CAST(generate_subscripts(after_rows, 1) - 1 AS INTEGER) AS row_index,
       to_json(map_from_entries(unnest(after_rows))) AS value
FROM entries
WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND event_type = 'INSERT'
