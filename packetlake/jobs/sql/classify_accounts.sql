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
)
SELECT unique_id, app_code, owner_code, user_id,
       coalesce(robot_flag, 0) = 0 AND coalesce(innernum_flag, 0) = 0 AND coalesce(death_flag, 0) = 0 AS is_real,
       coalesce(death_flag, 0) AS death_flag,
       CASE WHEN coalesce(robot_flag, 0) = 0 AND coalesce(innernum_flag, 0) = 0 AND coalesce(death_flag, 0) = 0 THEN 2 ELSE 3 END AS user_flag
FROM cm WHERE create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
