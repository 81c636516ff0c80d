-- @uses db_changes
SELECT entry_id,
       CASE WHEN event_type = 'DELETE' THEN 'before' ELSE 'after' END AS image,
       CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index,
       db_name, table_name, event_type,
       to_json(map_from_entries(unnest(rows))) AS value
FROM (SELECT *, CASE WHEN event_type = 'DELETE' THEN before_rows ELSE after_rows END AS rows
      FROM entries WHERE entry_type = 'ROWDATA')
