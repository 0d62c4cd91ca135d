SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_update_time DESC NULLS LAST, landed_at DESC NULLS LAST, app_code DESC NULLS LAST, owner_code DESC NULLS LAST, event_code DESC NULLS LAST, id DESC NULLS LAST, bill_id DESC NULLS LAST, target_id DESC NULLS LAST, upay_id DESC NULLS LAST, operator_id DESC NULLS LAST, merchant_flag DESC NULLS LAST, handle_flag DESC NULLS LAST, success_flag DESC NULLS LAST, status DESC NULLS LAST, del_flag DESC NULLS LAST, before_money DESC NULLS LAST, money DESC NULLS LAST, bank_name DESC NULLS LAST, bank_no DESC NULLS LAST, bank_user DESC NULLS LAST, bank_region DESC NULLS LAST, cash_ip DESC NULLS LAST, cash_no DESC NULLS LAST, operator_ip DESC NULLS LAST, remark DESC NULLS LAST, cause DESC NULLS LAST, operator_time DESC NULLS LAST, create_time DESC NULLS LAST) AS rn FROM cash_draws) t WHERE rn = 1
