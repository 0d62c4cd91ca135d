SELECT unique_id, create_time, create_time + INTERVAL 1 MONTH AS shifted FROM ledger
