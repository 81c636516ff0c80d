-- The wide sale-detail table.
sale_detail AS (
  SELECT order_detail_id, order_id, user_id, sku_id, user_gender,
         CAST(CASE WHEN birthday IS NULL OR d IS NULL THEN NULL
                   ELSE year(d) - year(birthday)
                        - CASE WHEN month(d) < month(birthday)
                                 OR (month(d) = month(birthday) AND day(d) < day(birthday)) THEN 1 ELSE 0 END
              END AS INTEGER) AS user_age,
         user_level, sku_price, sku_name, sku_tm_id, dt, sku_num, province_id
  FROM (
    SELECT l.id AS order_detail_id, l.order_id, o.user_id, l.sku_id, u.gender AS user_gender,
           u.birthday, try_cast(o.create_date AS DATE) AS d,
           CAST(u.user_level AS INTEGER) AS user_level,
           CAST(s.price AS DECIMAL(16,2)) AS sku_price, s.sku_name,
           CAST(s.tm_id AS VARCHAR) AS sku_tm_id, o.create_date AS dt, l.sku_num, o.province_id
    FROM order_lines l
    JOIN valid_orders o ON l.order_id = o.id
    LEFT JOIN current_users u ON CAST(u.id AS VARCHAR) = o.user_id
    LEFT JOIN sku_info s ON CAST(s.id AS VARCHAR) = l.sku_id
  )
),
sale_matches AS (
  SELECT * FROM sale_detail,
       (SELECT list_filter(string_split_regex('{keyword}', '\s+'), lambda t: t <> '') AS terms)
  WHERE dt = '{day}'
    AND (len(terms) = 0
         OR (sku_name IS NOT NULL
             AND list_aggregate(list_transform(terms, lambda t: contains(lower(sku_name), lower(t))), 'bool_and')))
)
