WITH cm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_update_time DESC NULLS LAST, landed_at DESC NULLS LAST, app_code DESC NULLS LAST, owner_code DESC NULLS LAST, event_code DESC NULLS LAST, id DESC NULLS LAST, user_id DESC NULLS LAST, nick DESC NULLS LAST, mobile DESC NULLS LAST, invitecode DESC NULLS LAST, email DESC NULLS LAST, avatar DESC NULLS LAST, register_ip DESC NULLS LAST, login_ip DESC NULLS LAST, gender DESC NULLS LAST, status DESC NULLS LAST, robot_flag DESC NULLS LAST, death_flag DESC NULLS LAST, innernum_flag DESC NULLS LAST, shutup_flag DESC NULLS LAST, forbid_flag DESC NULLS LAST, agent_flag DESC NULLS LAST, del_flag DESC NULLS LAST, create_by DESC NULLS LAST, birthday DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
    FROM members) t WHERE rn = 1
),
vm AS (
  SELECT app_code, owner_code, user_id, nick, mobile, invitecode, create_time, last_update_time, landed_at, unique_id,
         coalesce(robot_flag, 0) = 0 AND coalesce(innernum_flag, 0) = 0 AND coalesce(death_flag, 0) = 0 AS is_real,
         coalesce(death_flag, 0) AS death_flag
  FROM cm WHERE user_id >= 0 AND owner_code <> ''
),
vu AS (
  SELECT * EXCLUDE (un) FROM (
    SELECT vm.*, row_number() OVER (PARTITION BY app_code, owner_code, user_id
                                    ORDER BY last_update_time DESC NULLS LAST, landed_at DESC NULLS LAST, unique_id DESC) AS un
    FROM vm) t WHERE un = 1
),
p AS (
  SELECT topic, "partition", "offset", broker_time, json_extract_string(value, '$.unique_id') AS unique_id, json_extract_string(value, '$.app_code') AS app_code, json_extract_string(value, '$.owner_code') AS owner_code, json_extract_string(value, '$.event_code') AS event_code, TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id, TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) AS user_id, json_extract_string(value, '$.nick') AS nick, json_extract_string(value, '$.mobile') AS mobile, json_extract_string(value, '$.invitecode') AS invitecode, json_extract_string(value, '$.email') AS email, json_extract_string(value, '$.avatar') AS avatar, json_extract_string(value, '$.register_ip') AS register_ip, json_extract_string(value, '$.login_ip') AS login_ip, TRY_CAST(json_extract_string(value, '$.gender') AS INTEGER) AS gender, TRY_CAST(json_extract_string(value, '$.status') AS INTEGER) AS status, TRY_CAST(json_extract_string(value, '$.robot_flag') AS INTEGER) AS robot_flag, TRY_CAST(json_extract_string(value, '$.death_flag') AS INTEGER) AS death_flag, TRY_CAST(json_extract_string(value, '$.innernum_flag') AS INTEGER) AS innernum_flag, TRY_CAST(json_extract_string(value, '$.shutup_flag') AS INTEGER) AS shutup_flag, TRY_CAST(json_extract_string(value, '$.forbid_flag') AS INTEGER) AS forbid_flag, TRY_CAST(json_extract_string(value, '$.agent_flag') AS INTEGER) AS agent_flag, TRY_CAST(json_extract_string(value, '$.del_flag') AS INTEGER) AS del_flag, TRY_CAST(json_extract_string(value, '$.create_by') AS BIGINT) AS create_by, try_strptime(substr(json_extract_string(value, '$.birthday'), 1, 19), '%Y-%m-%d %H:%M:%S') AS birthday, try_strptime(substr(json_extract_string(value, '$.create_time'), 1, 19), '%Y-%m-%d %H:%M:%S') AS create_time, try_strptime(substr(json_extract_string(value, '$.last_update_time'), 1, 19), '%Y-%m-%d %H:%M:%S') AS last_update_time
  FROM (SELECT topic, "partition", "offset", broker_time, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS value FROM messages) m WHERE topic IN ('sk_user_baseinfo') AND value IS NOT NULL
),
k AS (SELECT * REPLACE ('sk_user_baseinfo' AS event_code) FROM p WHERE regexp_replace(event_code, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = 'sk_user_baseinfo'),
a AS (
  SELECT unique_id, app_code, owner_code, event_code, id, user_id, nick, mobile, invitecode, email, avatar, register_ip, login_ip, gender, status, robot_flag, death_flag, innernum_flag, shutup_flag, forbid_flag, agent_flag, del_flag, create_by, birthday, create_time, last_update_time, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS broker_time, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset" FROM cm
  UNION ALL
  SELECT unique_id, app_code, owner_code, event_code, id, user_id, nick, mobile, invitecode, email, avatar, register_ip, login_ip, gender, status, robot_flag, death_flag, innernum_flag, shutup_flag, forbid_flag, agent_flag, del_flag, create_by, birthday, create_time, last_update_time, 1, broker_time, "partition", "offset" FROM k
)
SELECT unique_id, app_code, owner_code, event_code, id, user_id, nick, mobile, invitecode, email, avatar, register_ip, login_ip, gender, status, robot_flag, death_flag, innernum_flag, shutup_flag, forbid_flag, agent_flag, del_flag, create_by, birthday, create_time, last_update_time FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_update_time DESC NULLS LAST, src DESC, broker_time DESC, "partition" DESC, "offset" DESC) AS rn FROM a) t WHERE rn = 1
