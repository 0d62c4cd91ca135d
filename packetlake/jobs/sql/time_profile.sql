SELECT 'members' AS table_name, app_code, owner_code, count(*) AS row_count, min(create_time) AS min_time, max(create_time) AS max_time, max(landed_at) AS max_landed FROM members GROUP BY app_code, owner_code
UNION ALL
SELECT 'ledger' AS table_name, app_code, owner_code, count(*) AS row_count, min(create_time) AS min_time, max(create_time) AS max_time, max(landed_at) AS max_landed FROM ledger GROUP BY app_code, owner_code
UNION ALL
SELECT 'packets' AS table_name, app_code, owner_code, count(*) AS row_count, min(create_time) AS min_time, max(create_time) AS max_time, max(landed_at) AS max_landed FROM packets GROUP BY app_code, owner_code
UNION ALL
SELECT 'grabs' AS table_name, app_code, owner_code, count(*) AS row_count, min(create_time) AS min_time, max(create_time) AS max_time, max(landed_at) AS max_landed FROM grabs GROUP BY app_code, owner_code
UNION ALL
SELECT 'cash_draws' AS table_name, app_code, owner_code, count(*) AS row_count, min(create_time) AS min_time, max(create_time) AS max_time, max(landed_at) AS max_landed FROM cash_draws GROUP BY app_code, owner_code
UNION ALL
SELECT 'recharge_orders' AS table_name, app_code, owner_code, count(*) AS row_count, min(create_time) AS min_time, max(create_time) AS max_time, max(landed_at) AS max_landed FROM recharge_orders GROUP BY app_code, owner_code
