-- @uses app_logs db_changes
WITH steps AS (
  SELECT log_date AS day, itemid AS item_id, uid, evid AS step FROM actions WHERE evid IN ('coupon', 'clickItem', 'addCart')
  UNION ALL
  SELECT o.create_date, l.sku_id, o.user_id, 'buy' FROM order_lines l JOIN valid_orders o ON l.order_id = o.id
)
SELECT day, item_id,
       count(DISTINCT uid) FILTER (WHERE step = 'coupon') AS claimed,
       count(DISTINCT uid) FILTER (WHERE step = 'clickItem') AS clicked,
       count(DISTINCT uid) FILTER (WHERE step = 'addCart') AS carted,
       count(DISTINCT uid) FILTER (WHERE step = 'buy') AS bought,
       len(list_intersect(coalesce(list(DISTINCT uid) FILTER (WHERE step = 'clickItem'), []),
                          coalesce(list(DISTINCT uid) FILTER (WHERE step = 'buy'), []))) AS converted,
       converted / nullif(clicked, 0) AS conversion
FROM steps WHERE item_id IS NOT NULL AND uid IS NOT NULL
GROUP BY day, item_id
