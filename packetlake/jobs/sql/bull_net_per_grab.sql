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
pk AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, event_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, chatg_id NULLS FIRST, bill_id NULLS FIRST, version NULLS FIRST, total NULLS FIRST, type NULLS FIRST, ip NULLS FIRST, create_time NULLS FIRST) AS rn FROM packets) t
   WHERE rn = 1 AND owner_code <> '' AND create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP) - INTERVAL 1 HOUR AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)),
gb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, event_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, redb_id NULLS FIRST, bill_id NULLS FIRST, create_by NULLS FIRST, "order" NULLS FIRST, create_time NULLS FIRST) AS rn FROM grabs) t
   WHERE rn = 1 AND owner_code <> '' AND create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP) - INTERVAL 1 HOUR AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)),
pd AS (
  SELECT DISTINCT p.unique_id, p.app_code, p.owner_code, p.id, p.user_id, p.chatg_id, p.bill_id, p.version, p.money, p.total, p.type, p.ip, p.create_time, l.is_real, l.death_flag, l.billt_id, l.money AS bill_money, l.create_time AS bill_create_time
  FROM pk p JOIN ld l ON p.app_code = l.app_code AND p.owner_code = l.owner_code AND p.user_id = l.user_id AND p.id = l.biz_id
  WHERE l.billt_id IN (5, 25, 34, 41, 44)
),
gd AS (
  SELECT DISTINCT g.unique_id, g.app_code, g.owner_code, g.id, g.user_id, g.redb_id, g.bill_id, g.create_by, g.money, g."order", g.create_time, l.is_real, l.death_flag, p.type, p.is_real AS redb_is_real,
         p.death_flag AS redb_death_flag, p.money AS redb_money, p.user_id AS redb_user_id, p.create_time AS bill_create_time,
         l.billt_id, l.biz_id, l.money AS bill_money, l.user_id AS bill_user_id
  FROM gb g
  JOIN pd p ON g.app_code = p.app_code AND g.owner_code = p.owner_code AND g.redb_id = p.id
  JOIN ld l ON g.app_code = l.app_code AND g.owner_code = l.owner_code AND g.user_id = l.user_id AND g.id = l.biz_id
  WHERE l.billt_id IN (3, 4, 24, 25, 45, 46) AND l.is_real <> p.is_real
),
bn AS (
  SELECT app_code, owner_code, user_id, is_real, biz_id, CAST(sum(bill_money) AS DECIMAL(32,2)) AS net_money, max(bill_create_time) AS bill_create_time
  FROM gd WHERE type = 2 AND billt_id IN (24, 25) GROUP BY ALL
),
bp AS (
  SELECT app_code, owner_code, CAST(bill_create_time AS DATE) AS create_date,
         CAST(coalesce(sum(CASE WHEN (is_real AND net_money < 0) OR (NOT is_real AND net_money > 0) THEN abs(net_money) END), 0) AS DECIMAL(32,2)) AS niu_payout_money_in,
         CAST(coalesce(sum(CASE WHEN (is_real AND net_money > 0) OR (NOT is_real AND net_money < 0) THEN abs(net_money) END), 0) AS DECIMAL(32,2)) AS niu_payout_money_out
  FROM bn GROUP BY ALL
),
mp AS (
  SELECT app_code, owner_code, CAST(bill_create_time AS DATE) AS create_date,
         CAST(coalesce(sum(CASE WHEN is_real AND death_flag = 1 THEN abs(bill_money) END), 0) AS DECIMAL(32,2)) AS lei_payout_money_death_in,
         CAST(coalesce(sum(CASE WHEN is_real AND death_flag = 0 THEN abs(bill_money) END), 0) AS DECIMAL(32,2)) AS lei_payout_money_other_in,
         CAST(coalesce(sum(CASE WHEN NOT is_real AND death_flag = 1 THEN abs(bill_money) END), 0) AS DECIMAL(32,2)) AS lei_payout_money_death_out,
         CAST(coalesce(sum(CASE WHEN NOT is_real AND death_flag = 0 THEN abs(bill_money) END), 0) AS DECIMAL(32,2)) AS lei_payout_money_other_out,
         CAST(coalesce(sum(CASE WHEN is_real THEN abs(bill_money) END), 0) AS DECIMAL(32,2)) AS lei_payout_real_total,
         CAST(coalesce(sum(CASE WHEN NOT is_real THEN abs(bill_money) END), 0) AS DECIMAL(32,2)) AS lei_payout_house_total
  FROM gd WHERE type = 1 AND billt_id = 4 GROUP BY ALL
),
roles AS (
  SELECT app_code, owner_code, CAST(bill_create_time AS DATE) AS create_date, type, CASE WHEN redb_is_real THEN 2 ELSE 3 END AS user_flag,
         true AS send, redb_user_id AS uid, redb_id, unique_id AS grab_key, money
  FROM gd WHERE (type = 1 AND billt_id = 3) OR (type = 2 AND billt_id = 25) OR (type = 3 AND billt_id = 46)
  UNION ALL
  SELECT app_code, owner_code, CAST(bill_create_time AS DATE), type, CASE WHEN is_real THEN 2 ELSE 3 END,
         false, user_id, redb_id, unique_id, money
  FROM gd WHERE (type = 1 AND billt_id = 3) OR (type = 2 AND billt_id = 25) OR (type = 3 AND billt_id = 46)
),
gs AS (
  SELECT app_code, owner_code, create_date, user_flag, type,
         CAST(coalesce(sum(CASE WHEN send THEN money END), 0) AS DECIMAL(32,2)) AS send_money,
         CAST(coalesce(sum(CASE WHEN NOT send THEN money END), 0) AS DECIMAL(32,2)) AS grab_money,
         count(DISTINCT CASE WHEN send THEN uid END) AS send_count_user,
         count(DISTINCT CASE WHEN NOT send THEN uid END) AS grab_count_user,
         count(DISTINCT CASE WHEN send THEN redb_id END) AS send_count,
         count(DISTINCT CASE WHEN NOT send THEN grab_key END) AS grab_count,
         count(DISTINCT uid) AS game_count_user
  FROM roles GROUP BY ALL
)
SELECT * FROM bn
