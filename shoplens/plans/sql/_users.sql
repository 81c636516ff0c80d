-- Users: the snapshot with the feed's user changes applied.
user_images AS (
  SELECT log_file, log_pos, event_type,
         generate_subscripts(rows, 1) AS row_index,
         map_from_entries(unnest(rows)) AS m
  FROM (SELECT *, CASE WHEN event_type = 'DELETE' THEN before_rows ELSE after_rows END AS rows
        FROM db_changes
        WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'user_info'
          AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
),
user_events AS (
  SELECT {'src': 0, 'log_file': NULL::VARCHAR, 'log_pos': NULL::BIGINT, 'row_index': NULL::BIGINT} AS ord,
         'SNAPSHOT' AS kind, id,
         login_name,
         nick_name,
         name,
         phone_num,
         email,
         user_level,
         birthday,
         gender,
         create_time,
         operate_time,
         true AS set_login_name,
         true AS set_nick_name,
         true AS set_name,
         true AS set_phone_num,
         true AS set_email,
         true AS set_user_level,
         true AS set_birthday,
         true AS set_gender,
         true AS set_create_time,
         true AS set_operate_time
  FROM user_info
  UNION ALL BY NAME
  SELECT {'src': 1, 'log_file': log_file, 'log_pos': log_pos, 'row_index': row_index} AS ord,
         event_type AS kind,
         CASE WHEN regexp_full_match(m['id'], '\s*[+-]?\d+\s*') THEN try_cast(m['id'] AS BIGINT) END AS id,
         m['login_name'] AS login_name,
         m['nick_name'] AS nick_name,
         m['name'] AS name,
         m['phone_num'] AS phone_num,
         m['email'] AS email,
         CAST(CASE WHEN regexp_full_match(m['user_level'], '\s*[+-]?\d+\s*') THEN try_cast(m['user_level'] AS BIGINT) END AS INTEGER) AS user_level,
         CASE WHEN regexp_full_match(m['birthday'], '\d{4}-\d{2}-\d{2}') THEN try_cast(m['birthday'] AS DATE) END AS birthday,
         m['gender'] AS gender,
         CASE WHEN regexp_full_match(m['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(m['create_time'] || '+00' AS TIMESTAMPTZ) END AS create_time,
         CASE WHEN regexp_full_match(m['operate_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(m['operate_time'] || '+00' AS TIMESTAMPTZ) END AS operate_time,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'login_name'))) AS set_login_name,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'nick_name'))) AS set_nick_name,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'name'))) AS set_name,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'phone_num'))) AS set_phone_num,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'email'))) AS set_email,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'user_level'))) AS set_user_level,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'birthday'))) AS set_birthday,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'gender'))) AS set_gender,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'create_time'))) AS set_create_time,
         (event_type = 'INSERT' OR (event_type = 'UPDATE' AND map_contains(m, 'operate_time'))) AS set_operate_time
  FROM user_images
),
user_state AS (
  SELECT id,
         arg_max(kind, ord) FILTER (WHERE kind IN ('SNAPSHOT', 'INSERT', 'DELETE')) AS last_kind,
         arg_max(struct_pack(v := login_name), ord) FILTER (WHERE set_login_name) AS v_login_name,
         arg_max(struct_pack(v := nick_name), ord) FILTER (WHERE set_nick_name) AS v_nick_name,
         arg_max(struct_pack(v := name), ord) FILTER (WHERE set_name) AS v_name,
         arg_max(struct_pack(v := phone_num), ord) FILTER (WHERE set_phone_num) AS v_phone_num,
         arg_max(struct_pack(v := email), ord) FILTER (WHERE set_email) AS v_email,
         arg_max(struct_pack(v := user_level), ord) FILTER (WHERE set_user_level) AS v_user_level,
         arg_max(struct_pack(v := birthday), ord) FILTER (WHERE set_birthday) AS v_birthday,
         arg_max(struct_pack(v := gender), ord) FILTER (WHERE set_gender) AS v_gender,
         arg_max(struct_pack(v := create_time), ord) FILTER (WHERE set_create_time) AS v_create_time,
         arg_max(struct_pack(v := operate_time), ord) FILTER (WHERE set_operate_time) AS v_operate_time
  FROM user_events WHERE id IS NOT NULL
  GROUP BY id
),
current_users AS (
  SELECT id, v_login_name.v AS login_name, v_nick_name.v AS nick_name, v_name.v AS name, v_phone_num.v AS phone_num, v_email.v AS email, v_user_level.v AS user_level, v_birthday.v AS birthday, v_gender.v AS gender, v_create_time.v AS create_time, v_operate_time.v AS operate_time
  FROM user_state WHERE last_kind <> 'DELETE'
)
