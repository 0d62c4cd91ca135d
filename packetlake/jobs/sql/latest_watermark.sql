SELECT app_code, owner_code, event_code, data_source, max(condition_etime) AS last_etime FROM extract_log WHERE status = 1 GROUP BY ALL
