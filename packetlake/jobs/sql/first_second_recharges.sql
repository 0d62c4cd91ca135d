WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1
),
cm AS (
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
rd AS (
  SELECT r.unique_id, r.app_code, r.owner_code, r.id, r.user_id, r.billt_id, r.money, r.create_time, u.is_real, u.nick, u.mobile, u.invitecode
  FROM rl r JOIN vu u ON r.app_code = u.app_code AND r.owner_code = u.owner_code AND r.user_id = u.user_id
  WHERE r.billt_id IN (1, 2, 42) AND r.create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
),
rk AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY app_code, owner_code, user_id ORDER BY id) AS INTEGER) AS rank FROM rd) t
  WHERE create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP)
),
rs AS (
  SELECT *, CAST(create_time AS DATE) AS create_date, 1 AS user_flag FROM rk
  UNION ALL
  SELECT *, CAST(create_time AS DATE), CASE WHEN is_real THEN 2 ELSE 3 END FROM rk
)
SELECT md5(app_code || owner_code || CAST(user_id AS VARCHAR) || CAST(rank AS VARCHAR)) AS id, app_code, owner_code, user_id,
       create_time AS create_date, rank, nick, mobile, invitecode, money AS amount, CASE WHEN is_real THEN 2 ELSE 3 END AS user_flag
FROM rk WHERE rank IN (1, 2)
