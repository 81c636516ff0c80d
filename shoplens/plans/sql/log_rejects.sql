-- @uses app_logs
SELECT msg_id,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed' ELSE 'no_device' END AS reason
FROM raw_logs
WHERE json_type(j) IS DISTINCT FROM 'OBJECT'
   OR json_extract_string(j, '$.mid') IS NULL
   OR json_extract_string(j, '$.mid') = ''
