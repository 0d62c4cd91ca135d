WITH n AS (SELECT max(condition_etime) + INTERVAL 10 MINUTE AS now FROM extract_log)
SELECT id, app_code, owner_code, event_code, data_source, condition_stime, condition_etime, CAST(coalesce(retry, 0) + 1 AS INTEGER) AS retry
FROM extract_log, n
WHERE status <= 0 AND coalesce(retry, 0) < 3 AND create_time >= now - INTERVAL 120 MINUTE AND create_time <= now - INTERVAL 3 MINUTE
