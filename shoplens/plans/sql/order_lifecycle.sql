-- @uses db_changes
WITH images AS (
  SELECT log_file, log_pos, executed_at, event_type, table_name, generate_subscripts(rows, 1) AS row_index,
         map_from_entries(unnest(rows)) AS m
  FROM (SELECT *, CASE WHEN event_type = 'DELETE' THEN before_rows ELSE after_rows END AS rows
        FROM entries
        WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name IN ('order_info', 'payment_info')
          AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
),
orders AS (
  SELECT m['id'] AS id,
         min(executed_at) FILTER (WHERE event_type = 'INSERT') AS created_at,
         min(executed_at) FILTER (WHERE event_type <> 'DELETE' AND m['order_status'] = '1002') AS paid_at,
         min(executed_at) FILTER (WHERE event_type <> 'DELETE' AND m['order_status'] = '1004') AS shipped_at,
         min(executed_at) FILTER (WHERE event_type <> 'DELETE' AND m['order_status'] = '1003') AS cancelled_at,
         min(executed_at) FILTER (WHERE event_type = 'DELETE') AS deleted_at,
         try_cast(last(struct_pack(v := m['total_amount']) ORDER BY log_file, log_pos, row_index)
                  FILTER (WHERE event_type <> 'DELETE').v AS DECIMAL(16,2)) AS due
  FROM images WHERE table_name = 'order_info' AND m['id'] <> '' GROUP BY m['id']
),
payments AS (
  SELECT m['order_id'] AS id, sum(try_cast(m['total_amount'] AS DECIMAL(16,2))) AS paid
  FROM images WHERE table_name = 'payment_info' AND event_type = 'INSERT' GROUP BY m['order_id']
)
SELECT o.*, p.paid,
       CASE WHEN p.id IS NULL THEN 'none' WHEN p.paid = o.due THEN 'matched' ELSE 'mismatched' END AS payment
FROM orders o LEFT JOIN payments p ON p.id = o.id
WHERE o.created_at IS NOT NULL
