SELECT * FROM ledger WHERE user_id >= 0 AND owner_code <> ''
