-- @uses db_changes
WITH images AS (
  SELECT log_file, log_pos, executed_at, event_type,
         generate_subscripts(rows, 1) AS row_index,
         map_from_entries(unnest(rows)) AS m
  FROM (SELECT *, CASE WHEN event_type = 'DELETE' THEN before_rows ELSE after_rows END AS rows
        FROM db_changes
        WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info'
          AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY log_file DESC, log_pos DESC, row_index DESC) AS rn
  FROM images
)
SELECT m['id'] AS id, m['order_status'] AS order_status, m['user_id'] AS user_id,
       m['province_id'] AS province_id, m['total_amount'] AS total_amount,
       m['create_time'] AS create_time, m['operate_time'] AS operate_time,
       m['tracking_no'] AS tracking_no, executed_at AS updated_at
FROM ranked WHERE rn = 1 AND event_type <> 'DELETE'
