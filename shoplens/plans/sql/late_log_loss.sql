WITH fetched AS (SELECT batch_at, received_at FROM app_logs JOIN log_batches USING (msg_id)),
late AS (
  SELECT greatest(0, coalesce(epoch_ms(max(received_at) OVER (ORDER BY batch_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING))
                              - epoch_ms(received_at), 0)) AS ms
  FROM fetched
),
counts AS (SELECT ceil(ms / 60000.0)::BIGINT AS limit_min, count(*) AS logs FROM late GROUP BY limit_min)
SELECT a.limit_min, a.logs, coalesce(sum(b.logs), 0)::BIGINT AS lost, coalesce(sum(b.logs), 0) / (SELECT sum(logs) FROM counts) AS share
FROM counts a LEFT JOIN counts b ON b.limit_min > a.limit_min GROUP BY a.limit_min, a.logs
