WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1
),
current AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_update_time DESC NULLS LAST, landed_at DESC NULLS LAST, app_code DESC NULLS LAST, owner_code DESC NULLS LAST, event_code DESC NULLS LAST, id DESC NULLS LAST, bill_id DESC NULLS LAST, target_id DESC NULLS LAST, upay_id DESC NULLS LAST, operator_id DESC NULLS LAST, merchant_flag DESC NULLS LAST, handle_flag DESC NULLS LAST, success_flag DESC NULLS LAST, status DESC NULLS LAST, del_flag DESC NULLS LAST, before_money DESC NULLS LAST, money DESC NULLS LAST, bank_name DESC NULLS LAST, bank_no DESC NULLS LAST, bank_user DESC NULLS LAST, bank_region DESC NULLS LAST, cash_ip DESC NULLS LAST, cash_no DESC NULLS LAST, operator_ip DESC NULLS LAST, remark DESC NULLS LAST, cause DESC NULLS LAST, operator_time DESC NULLS LAST, create_time DESC NULLS LAST) AS rn FROM cash_draws) t WHERE rn = 1
),
asked AS (
  SELECT unique_id, app_code, owner_code, target_id, status, money, create_time,
         (SELECT max(p.create_time) FROM current p WHERE p.app_code = c.app_code AND p.owner_code = c.owner_code
          AND p.target_id = c.target_id AND p.status = 2 AND p.create_time < c.create_time) AS previous_paid_time
  FROM current c WHERE target_id >= 0 AND owner_code <> ''
)
SELECT a.*, coalesce(sum(e.money) FILTER (WHERE billt_id IN (1, 2, 42)), 0) AS recharge_money,
       coalesce(sum(e.money) FILTER (WHERE billt_id IN (8, 9, 16, 19, 20, 21, 22, 23, 27, 28, 30, 31, 38, 43)), 0) AS reward_money,
       coalesce(-sum(e.money) FILTER (WHERE billt_id IN (3, 5, 24, 25, 32, 36, 41, 46) AND e.money < 0), 0) AS stake_money
FROM asked a LEFT JOIN rl e ON e.app_code = a.app_code AND e.owner_code = a.owner_code AND e.user_id = a.target_id
  AND e.create_time < a.create_time AND (previous_paid_time IS NULL OR e.create_time >= previous_paid_time)
GROUP BY ALL
