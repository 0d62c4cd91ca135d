WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1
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
versions AS (
  SELECT unique_id, last_update_time, house FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, last_update_time ORDER BY landed_at DESC NULLS LAST, house DESC) AS rn
    FROM (SELECT *, coalesce(robot_flag, 0) <> 0 OR coalesce(innernum_flag, 0) <> 0 OR coalesce(death_flag, 0) <> 0 AS house FROM members) m) t
  WHERE rn = 1
),
turns AS (
  SELECT * FROM (SELECT *, lag(house) OVER (PARTITION BY unique_id ORDER BY last_update_time NULLS FIRST) AS before FROM versions) t
  WHERE before IS NULL OR before <> house
),
numbered AS (
  SELECT unique_id, house, last_update_time, CAST(row_number() OVER w AS INTEGER) AS period_number, lead(last_update_time) OVER w AS valid_to
  FROM turns WINDOW w AS (PARTITION BY unique_id ORDER BY last_update_time NULLS FIRST)
),
periods AS (
  SELECT u.app_code, u.owner_code, u.user_id, period_number, CASE WHEN house THEN 3 ELSE 2 END AS user_flag,
         CASE WHEN period_number > 1 THEN n.last_update_time END AS valid_from, valid_to
  FROM numbered n JOIN vu u USING (unique_id)
)
SELECT p.*, count(k.unique_id) AS entry_count, coalesce(sum(k.money), 0) AS user_profit
FROM periods p LEFT JOIN kept k ON k.app_code = p.app_code AND k.owner_code = p.owner_code AND k.user_id = p.user_id
  AND coalesce(k.create_time, TIMESTAMP '0001-01-01') >= coalesce(valid_from, TIMESTAMP '0001-01-01')
  AND coalesce(k.create_time, TIMESTAMP '0001-01-01') < coalesce(valid_to, TIMESTAMP '9999-12-31')
GROUP BY ALL
