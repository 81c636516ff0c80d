-- Every action copied into each of the 60 five-second-sliding windows that hold it.
window_events AS (
  SELECT mid, uid, evid, itemid, ts, unnest(range(ts // 5000 + 1, ts // 5000 + 61)) AS end_slot
  FROM actions
),
window_profiles AS (
  SELECT mid, end_slot,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
         coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
         coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM window_events
  GROUP BY mid, end_slot
),
alert_windows AS (
  SELECT *, row_number() OVER (PARTITION BY mid, (end_slot * 5000) // 60000 ORDER BY end_slot DESC) AS rn
  FROM window_profiles
  WHERE len(uids) >= 3 AND NOT clicked
),
alert_docs AS (
  SELECT mid || '-' || strftime(timezone('UTC', to_timestamp(end_slot * 5)), '%Y-%m-%d %H:%M') AS doc_id,
         mid,
         strftime(timezone('UTC', to_timestamp(end_slot * 5)), '%Y-%m-%d') AS alert_date,
         uids, item_ids, events, end_slot * 5000 AS ts
  FROM alert_windows WHERE rn = 1
)
