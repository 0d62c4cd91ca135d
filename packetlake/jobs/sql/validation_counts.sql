SELECT owner_code, event_code, count(DISTINCT id) AS data_count FROM ledger
WHERE create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP) AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
GROUP BY app_code, owner_code, event_code
