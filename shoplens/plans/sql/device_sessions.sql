-- @uses app_logs
WITH gaps AS (
  SELECT *, type IS NOT DISTINCT FROM 'startup' AS is_launch,
         coalesce(received_at - lag(received_at) OVER w >= INTERVAL {gap} MINUTE, true) AS starts
  FROM usable_logs WINDOW w AS (PARTITION BY mid ORDER BY received_at, msg_id)
),
numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY mid ORDER BY received_at, msg_id ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT mid, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) FILTER (WHERE is_launch) AS launches, count(*) FILTER (WHERE NOT is_launch) AS actions,
       first(pgid ORDER BY received_at, msg_id, pgid) FILTER (WHERE NOT is_launch AND pgid IS NOT NULL) AS entry_page,
       last(npgid ORDER BY received_at, msg_id, npgid) FILTER (WHERE NOT is_launch AND npgid IS NOT NULL) AS exit_page
FROM numbered GROUP BY mid, session
