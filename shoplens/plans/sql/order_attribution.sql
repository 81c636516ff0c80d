-- @uses app_logs db_changes
WITH traced AS (
  SELECT o.id, o.user_id, o.create_date, o.total_amount, l.msg_id AS launch_id, l.received_at AS launched_at,
         l.mid, l.area, l.os, l.ch, l.vs,
         row_number() OVER (PARTITION BY o.id ORDER BY l.received_at DESC NULLS LAST, l.msg_id DESC) AS place
  FROM valid_orders o
  LEFT JOIN launches l ON l.uid = o.user_id AND l.ts <= epoch_ms(timezone('UTC', try_cast(o.create_time AS TIMESTAMP)))
)
SELECT * EXCLUDE place FROM traced WHERE place = 1
