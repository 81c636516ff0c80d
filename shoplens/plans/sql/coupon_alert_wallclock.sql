-- @uses app_logs
WITH arrived AS (
  SELECT mid, uid, evid, itemid, msg_id, epoch_ms(batch_at) // 5000 AS batch
  FROM actions JOIN log_batches USING (msg_id)
),
-- Each batch looks at the logs of the last sixty batches, its own included.
looks AS (
  SELECT mid, look,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
         coalesce(list(evid ORDER BY msg_id) FILTER (WHERE evid IS NOT NULL), []) AS events
  FROM (SELECT *, unnest(range(batch, batch + 60)) AS look FROM arrived)
  GROUP BY mid, look
  HAVING count(DISTINCT uid) FILTER (WHERE evid = 'coupon') >= 3 AND NOT bool_or(coalesce(evid = 'clickItem', false))
)
SELECT mid || '-' || strftime(timezone('UTC', to_timestamp(look * 5)), '%Y-%m-%d %H:%M') AS doc_id, mid,
       strftime(timezone('UTC', to_timestamp(look * 5)), '%Y-%m-%d') AS alert_date, uids, item_ids, events, look * 5000 AS ts
FROM looks
QUALIFY row_number() OVER (PARTITION BY mid, look // 12 ORDER BY look DESC) = 1
