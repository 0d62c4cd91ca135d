WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1 AND create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP) AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
),
nw AS (
  SELECT *, regexp_replace(replace(replace(replace(intro, ',', ''), '提现成功', ''), '元', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS wt
  FROM rl
),
kept AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, biz_id,
         CASE WHEN billt_id = 14 THEN CASE WHEN wt = '' THEN CAST(0 AS DECIMAL(20,2)) ELSE -CAST(wt AS DECIMAL(20,2)) END
              WHEN billt_id IN (11, 15) THEN CAST(0 AS DECIMAL(20,2)) ELSE money END AS money,
         intro, create_time
  FROM nw
  WHERE billt_id <> 14 OR wt = '' OR (regexp_full_match(wt, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(wt AS DECIMAL(20,2)) IS NOT NULL)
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
ld AS (
  SELECT k.unique_id, k.app_code, k.owner_code, k.id, k.user_id, k.billt_id, k.biz_id, k.money, k.intro, k.create_time,
         u.is_real, u.death_flag
  FROM kept k JOIN vu u ON k.app_code = u.app_code AND k.owner_code = u.owner_code AND k.user_id = u.user_id
),
seg AS (
  SELECT *, CAST(create_time AS DATE) AS create_date, 1 AS user_flag FROM ld
  UNION ALL
  SELECT *, CAST(create_time AS DATE) AS create_date, CASE WHEN is_real THEN 2 ELSE 3 END AS user_flag FROM ld
)
SELECT app_code, owner_code, create_date, user_flag,
       count(DISTINCT CASE WHEN billt_id IN (3, 5, 24, 25, 32, 36, 41, 46) THEN user_id END) AS active_user_count,
       count(DISTINCT CASE WHEN billt_id IN (8, 9, 16, 19, 20, 21, 22, 23, 27, 28, 30, 31, 38, 43) THEN user_id END) AS reward_user_count,
       count(DISTINCT CASE WHEN billt_id IN (8, 9, 31, 38) THEN user_id END) AS commision_user_count
FROM seg GROUP BY ALL
