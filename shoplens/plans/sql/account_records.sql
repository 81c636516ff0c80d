-- @uses app_logs db_changes
WITH images AS (
  SELECT entry_id, executed_at, table_name,
         map_from_entries(unnest(list_concat(coalesce(before_rows, []), coalesce(after_rows, [])))) AS m
  FROM entries
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb'
),
owners AS (
  SELECT m['id'] AS order_id, m['user_id'] AS uid FROM images WHERE table_name = 'order_info'
),
concerned AS (
  SELECT entry_id, executed_at, CASE WHEN table_name = 'user_info' THEN m['id'] ELSE m['user_id'] END AS uid FROM images
  UNION ALL
  SELECT i.entry_id, i.executed_at, o.uid
  FROM images i JOIN owners o ON o.order_id = i.m['order_id']
  WHERE coalesce(i.m['user_id'], '') = '' AND i.m['order_id'] <> ''
)
SELECT uid, 'app_logs' AS source, msg_id AS record_id, received_at AS recorded_at FROM parsed_logs WHERE uid <> ''
UNION ALL
SELECT CAST(id AS VARCHAR), 'user_info', id, create_time FROM user_info WHERE id IS NOT NULL
UNION ALL
SELECT DISTINCT uid, 'db_changes', entry_id, executed_at FROM concerned WHERE uid <> ''
