SELECT DISTINCT * EXCLUDE (landed_at) FROM ledger
