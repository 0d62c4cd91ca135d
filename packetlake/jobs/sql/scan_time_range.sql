SELECT * FROM ledger WHERE app_code = 'rbx' AND create_time >= TIMESTAMP '2024-06-01 00:00:00' AND create_time < TIMESTAMP '2024-06-08 00:00:00'
