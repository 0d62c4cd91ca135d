WITH st AS (SELECT unique_id, app_code, owner_code, event_code, id, user_id, billt_id, biz_id, create_by, money, money_before, money_after, intro, create_time FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, event_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, create_by NULLS FIRST, money_before NULLS FIRST, money_after NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn FROM ledger) t WHERE rn = 1),
sl AS (SELECT TIMESTAMP '2024-06-10 00:00:00' + to_seconds(CAST(k * 3600 AS BIGINT)) AS condition_stime,
              least(TIMESTAMP '2024-06-10 00:00:00' + to_seconds(CAST((k + 1) * 3600 AS BIGINT)), TIMESTAMP '2024-06-11 00:00:00') AS condition_etime
       FROM (SELECT unnest(range(24)) AS k) x)
SELECT 'rbx' AS app_code, 'gd01' AS owner_code, 'sk_bill' AS event_code,
       (SELECT min(data_source) FROM extract_log WHERE app_code = 'rbx' AND owner_code = 'gd01' AND event_code = 'sk_bill') AS data_source, sl.condition_stime, sl.condition_etime,
       (SELECT count(*) FROM st WHERE app_code = 'rbx' AND owner_code = 'gd01' AND create_time >= sl.condition_stime AND create_time < sl.condition_etime) AS data_count,
       'renew' AS remark, 1 AS status
FROM sl
