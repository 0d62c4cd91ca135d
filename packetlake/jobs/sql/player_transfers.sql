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
ps AS (
  SELECT * FROM (SELECT unique_id, app_code, owner_code, id, user_id, bill_id, money, total, type, create_time, landed_at, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST) AS rn FROM packets) t
  WHERE rn = 1 AND user_id >= 0 AND owner_code <> ''
),
gs AS (
  SELECT * FROM (SELECT unique_id, app_code, owner_code, id, user_id, redb_id, bill_id, money, landed_at, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST) AS rn FROM grabs) t
  WHERE rn = 1 AND user_id >= 0 AND owner_code <> ''
),
moved AS (
  SELECT g.app_code, g.owner_code, p.user_id AS sender, g.user_id AS grabber, coalesce(g.money, 0) AS money
  FROM gs g JOIN ps p ON g.app_code = p.app_code AND g.owner_code = p.owner_code AND g.redb_id = p.id
  JOIN vu s ON s.app_code = p.app_code AND s.owner_code = p.owner_code AND s.user_id = p.user_id AND s.is_real
  JOIN vu r ON r.app_code = g.app_code AND r.owner_code = g.owner_code AND r.user_id = g.user_id AND r.is_real
  WHERE p.user_id <> g.user_id
),
grabbed AS (SELECT app_code, owner_code, grabber, CAST(sum(money) AS DOUBLE) AS m FROM moved GROUP BY ALL),
pairs AS (
  SELECT app_code, owner_code, least(sender, grabber) AS user_a, greatest(sender, grabber) AS user_b,
         count(*) FILTER (WHERE sender < grabber) AS a_to_b_grabs, coalesce(sum(money) FILTER (WHERE sender < grabber), 0) AS a_to_b_money,
         count(*) FILTER (WHERE sender > grabber) AS b_to_a_grabs, coalesce(sum(money) FILTER (WHERE sender > grabber), 0) AS b_to_a_money
  FROM moved GROUP BY ALL
)
SELECT p.*, CASE WHEN a.m <> 0 THEN CAST(b_to_a_money AS DOUBLE) / a.m ELSE 0 END AS share_of_a,
       CASE WHEN b.m <> 0 THEN CAST(a_to_b_money AS DOUBLE) / b.m ELSE 0 END AS share_of_b
FROM pairs p
LEFT JOIN grabbed a ON a.app_code = p.app_code AND a.owner_code = p.owner_code AND a.grabber = user_a
LEFT JOIN grabbed b ON b.app_code = p.app_code AND b.owner_code = p.owner_code AND b.grabber = user_b
