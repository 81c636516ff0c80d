-- Parsed app logs: one row per log whose body is a JSON object.
raw_logs AS (
  SELECT msg_id, received_at, value, try_cast(value AS JSON) AS j FROM app_logs
),
parsed_logs AS (
  SELECT msg_id, received_at, value,
         epoch_ms(received_at) AS ts,
         strftime(timezone('UTC', received_at), '%Y-%m-%d') AS log_date,
         strftime(timezone('UTC', received_at), '%H') AS log_hour,
         json_extract_string(j, '$.type') AS type,
         json_extract_string(j, '$.mid') AS mid,
         json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid,
         json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os,
         json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.vs') AS vs,
         json_extract_string(j, '$.evid') AS evid,
         json_extract_string(j, '$.pgid') AS pgid,
         json_extract_string(j, '$.npgid') AS npgid,
         json_extract_string(j, '$.itemid') AS itemid
  FROM raw_logs
  WHERE json_type(j) = 'OBJECT'
),
usable_logs AS (
  SELECT * FROM parsed_logs WHERE mid IS NOT NULL AND mid <> ''
),
launches AS (
  SELECT * FROM usable_logs WHERE type = 'startup'
),
actions AS (
  SELECT * FROM usable_logs WHERE type IS DISTINCT FROM 'startup'
),
first_launches AS (
  SELECT mid, log_date, log_hour, uid, appid, area, os, ch, type, vs, ts, msg_id
  FROM (SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, msg_id) AS rn
        FROM launches)
  WHERE rn = 1
),
device_firsts AS (
  SELECT mid, log_date, log_hour, uid, appid, area, os, ch, vs, ts, msg_id
  FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, msg_id) AS rn
        FROM launches)
  WHERE rn = 1
)
