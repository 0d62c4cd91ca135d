WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1
),
ps AS (
  SELECT * FROM (SELECT unique_id, app_code, owner_code, id, user_id, bill_id, money, total, type, create_time, landed_at, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST) AS rn FROM packets) t
  WHERE rn = 1 AND user_id >= 0 AND owner_code <> ''
),
gs AS (
  SELECT * FROM (SELECT unique_id, app_code, owner_code, id, user_id, redb_id, bill_id, money, landed_at, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST) AS rn FROM grabs) t
  WHERE rn = 1 AND user_id >= 0 AND owner_code <> ''
),
g AS (
  SELECT x.*, CASE WHEN count(e.unique_id) = 0 THEN 'missing' WHEN bool_or(abs(e.money) = x.money) THEN 'equal' ELSE 'different' END AS state
  FROM gs x LEFT JOIN rl e ON e.app_code = x.app_code AND e.owner_code = x.owner_code AND e.id = x.bill_id
  GROUP BY ALL
),
p AS (
  SELECT x.*, CASE WHEN count(e.unique_id) = 0 THEN 'missing' WHEN bool_or(abs(e.money) = x.money) THEN 'equal' ELSE 'different' END AS state
  FROM ps x LEFT JOIN rl e ON e.app_code = x.app_code AND e.owner_code = x.owner_code AND e.id = x.bill_id
  GROUP BY ALL
)
SELECT p.unique_id, p.app_code, p.owner_code, p.id, p.user_id, p.type, p.money, p.total, p.create_time,
       count(g.unique_id) AS grab_count, coalesce(sum(g.money), 0) AS grab_money, any_value(p.total) - count(g.unique_id) AS open_shares,
       any_value(p.money) - coalesce(sum(g.money), 0) AS open_money, p.state AS entry_state,
       count(*) FILTER (WHERE g.state = 'missing') AS missing_entries, count(*) FILTER (WHERE g.state = 'different') AS different_entries
FROM p LEFT JOIN g ON g.app_code = p.app_code AND g.owner_code = p.owner_code AND g.redb_id = p.id
GROUP BY ALL
