SELECT app_code, owner_code, event_code, data_source,
       max(CASE WHEN status = 1 THEN condition_etime END) AS last_etime,
       count(CASE WHEN status <= 0 AND coalesce(retry, 0) < 3 THEN 1 END) AS open_failures,
       count(CASE WHEN status <= 0 AND coalesce(retry, 0) >= 3 THEN 1 END) AS exhausted,
       CAST(coalesce(sum(CASE WHEN status = 1 THEN coalesce(data_count, 0) END), 0) AS BIGINT) AS rows_loaded
FROM extract_log GROUP BY ALL
