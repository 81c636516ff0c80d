-- @uses app_logs
SELECT log_date, mid,
       coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS coupon_uids,
       coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS coupon_items,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE evid = 'coupon')::BIGINT AS coupons,
       coalesce(bool_or(evid = 'clickItem'), false) AS clicked
FROM actions GROUP BY log_date, mid
