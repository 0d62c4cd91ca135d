WITH orders AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_update_time DESC NULLS LAST, landed_at DESC NULLS LAST, app_code DESC NULLS LAST, owner_code DESC NULLS LAST, event_code DESC NULLS LAST, id DESC NULLS LAST, user_id DESC NULLS LAST, type DESC NULLS LAST, chanel_id DESC NULLS LAST, drop_order_flag DESC NULLS LAST, paid_id DESC NULLS LAST, audit_id DESC NULLS LAST, creater_id DESC NULLS LAST, version DESC NULLS LAST, bank_id DESC NULLS LAST, payee_id DESC NULLS LAST, amount DESC NULLS LAST, bef_rechange_balance DESC NULLS LAST, first_recharge_flag DESC NULLS LAST, deal_flag DESC NULLS LAST, paid_flag DESC NULLS LAST, audit_flag DESC NULLS LAST, del_flag DESC NULLS LAST, valid_flag DESC NULLS LAST, local_no DESC NULLS LAST, chanel_name DESC NULLS LAST, description DESC NULLS LAST, payee_name DESC NULLS LAST, bank_remark DESC NULLS LAST, cause DESC NULLS LAST, out_trade_no DESC NULLS LAST, bank_recharge_type DESC NULLS LAST, bank_user DESC NULLS LAST, bank_last_no DESC NULLS LAST, pay_bean DESC NULLS LAST, bank_name DESC NULLS LAST, paid_time DESC NULLS LAST, audited_time DESC NULLS LAST, create_time DESC NULLS LAST, valid_time DESC NULLS LAST) AS rn FROM recharge_orders) t WHERE rn = 1),
recharges AS (WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1
)
SELECT * FROM rl WHERE billt_id IN (1, 2, 42)),
sides AS (
  SELECT app_code, owner_code, CAST(paid_time AS DATE) AS create_date, type, 1 AS o, amount AS om, 0 AS e, 0 AS em FROM orders
  WHERE paid_flag = 1 AND paid_time IS NOT NULL AND user_id >= 0 AND owner_code <> '' AND type IN (1, 2, 42)
  UNION ALL
  SELECT app_code, owner_code, CAST(create_time AS DATE), billt_id, 0, 0, 1, money FROM recharges)
SELECT app_code, owner_code, create_date, type, CAST(sum(o) AS BIGINT) AS order_count, CAST(sum(om) AS DECIMAL(32,2)) AS order_amount,
       CAST(sum(e) AS BIGINT) AS entry_count, CAST(sum(em) AS DECIMAL(32,2)) AS entry_amount, CAST(sum(em) - sum(om) AS DECIMAL(32,2)) AS difference
FROM sides GROUP BY ALL
