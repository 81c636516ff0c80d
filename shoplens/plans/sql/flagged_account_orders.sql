-- @uses app_logs alerts db_changes
WITH named AS (SELECT unnest(uids) AS uid, mid, ts FROM alert_docs),
flagged AS (
  SELECT uid, to_timestamp(min(ts) / 1000) AS first_alert, count(*) AS alerts, count(DISTINCT mid) AS devices
  FROM named GROUP BY uid
)
SELECT f.*, (SELECT count(*) FROM valid_orders o
             WHERE o.user_id = f.uid AND try_cast(o.create_time || '+00' AS TIMESTAMPTZ) >= f.first_alert) AS orders,
       coalesce((SELECT sum(o.total_amount) FROM valid_orders o
                 WHERE o.user_id = f.uid AND try_cast(o.create_time || '+00' AS TIMESTAMPTZ) >= f.first_alert), 0) AS amount
FROM flagged f
