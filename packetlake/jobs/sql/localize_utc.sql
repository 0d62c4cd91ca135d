SELECT unique_id, strftime(create_time, '%Y-%m-%dT%H:%M:%SZ') AS utc_text, CAST(create_time AS TIMESTAMP) + INTERVAL 8 HOUR AS local_time FROM ledger
