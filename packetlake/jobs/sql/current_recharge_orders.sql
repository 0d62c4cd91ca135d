SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_update_time DESC NULLS LAST, landed_at DESC NULLS LAST, app_code DESC NULLS LAST, owner_code DESC NULLS LAST, event_code DESC NULLS LAST, id DESC NULLS LAST, user_id DESC NULLS LAST, type DESC NULLS LAST, chanel_id DESC NULLS LAST, drop_order_flag DESC NULLS LAST, paid_id DESC NULLS LAST, audit_id DESC NULLS LAST, creater_id DESC NULLS LAST, version DESC NULLS LAST, bank_id DESC NULLS LAST, payee_id DESC NULLS LAST, amount DESC NULLS LAST, bef_rechange_balance DESC NULLS LAST, first_recharge_flag DESC NULLS LAST, deal_flag DESC NULLS LAST, paid_flag DESC NULLS LAST, audit_flag DESC NULLS LAST, del_flag DESC NULLS LAST, valid_flag DESC NULLS LAST, local_no DESC NULLS LAST, chanel_name DESC NULLS LAST, description DESC NULLS LAST, payee_name DESC NULLS LAST, bank_remark DESC NULLS LAST, cause DESC NULLS LAST, out_trade_no DESC NULLS LAST, bank_recharge_type DESC NULLS LAST, bank_user DESC NULLS LAST, bank_last_no DESC NULLS LAST, pay_bean DESC NULLS LAST, bank_name DESC NULLS LAST, paid_time DESC NULLS LAST, audited_time DESC NULLS LAST, create_time DESC NULLS LAST, valid_time DESC NULLS LAST) AS rn FROM recharge_orders) t WHERE rn = 1
