SELECT *, CAST(create_time AS DATE) AS dt FROM ledger
