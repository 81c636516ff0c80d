-- Change-feed helpers: one copy per entry, and row images as maps.
entries AS (
  SELECT DISTINCT ON (entry_id) * FROM db_changes ORDER BY entry_id
),
order_insert_images AS (
  SELECT entry_id, log_file, log_pos, executed_at,
         CAST(generate_subscripts(after_rows, 1) - 1 AS INTEGER) AS row_index,
         map_from_entries(unnest(after_rows)) AS m
  FROM db_changes
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info'
    AND event_type = 'INSERT'
),
order_images_checked AS (
  SELECT *, m['id'] AS id,
         CASE WHEN m['id'] IS NULL OR m['id'] = '' THEN 'no_id'
              WHEN try_cast(m['total_amount'] AS DECIMAL(16,2)) IS NULL THEN 'bad_amount'
              WHEN NOT coalesce(regexp_full_match(m['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
                THEN 'bad_create_time'
         END AS reason
  FROM order_insert_images
),
valid_orders AS (
  SELECT m['id'] AS id, m['province_id'] AS province_id, m['consignee'] AS consignee,
         m['order_comment'] AS order_comment, m['consignee_tel'] AS consignee_tel,
         m['order_status'] AS order_status, m['payment_way'] AS payment_way,
         m['user_id'] AS user_id, m['img_url'] AS img_url,
         try_cast(m['total_amount'] AS DECIMAL(16,2)) AS total_amount,
         m['expire_time'] AS expire_time, m['delivery_address'] AS delivery_address,
         m['create_time'] AS create_time, m['operate_time'] AS operate_time,
         m['tracking_no'] AS tracking_no, m['parent_order_id'] AS parent_order_id,
         m['out_trade_no'] AS out_trade_no, m['trade_body'] AS trade_body,
         substr(m['create_time'], 1, 10) AS create_date,
         substr(m['create_time'], 12, 2) AS create_hour
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_file, log_pos, row_index) AS rn
        FROM order_images_checked WHERE reason IS NULL)
  WHERE rn = 1
),
order_line_images AS (
  SELECT log_file, log_pos,
         CAST(generate_subscripts(after_rows, 1) - 1 AS INTEGER) AS row_index,
         map_from_entries(unnest(after_rows)) AS m
  FROM db_changes
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_detail'
    AND event_type = 'INSERT'
),
order_lines AS (
  SELECT m['id'] AS id, m['order_id'] AS order_id, m['sku_id'] AS sku_id, m['sku_name'] AS sku_name,
         try_cast(m['order_price'] AS DECIMAL(16,2)) AS order_price,
         CASE WHEN regexp_full_match(m['sku_num'], '\s*[+-]?\d+\s*') THEN try_cast(m['sku_num'] AS BIGINT) END AS sku_num,
         m['create_time'] AS create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY log_file, log_pos, row_index) AS rn
        FROM order_line_images WHERE m['id'] IS NOT NULL AND m['id'] <> '')
  WHERE rn = 1
)
