WITH st AS (SELECT unique_id, app_code, owner_code, event_code, id, user_id, billt_id, biz_id, create_by, money, money_before, money_after, intro, create_time FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, event_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, create_by NULLS FIRST, money_before NULLS FIRST, money_after NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn FROM ledger) t WHERE rn = 1),
n AS (SELECT max(condition_etime) + INTERVAL 6 HOUR - INTERVAL 2 SECOND AS stop FROM extract_log),
f AS (SELECT app_code, owner_code, event_code, data_source, max(condition_etime) AS w FROM extract_log
      WHERE status = 1 AND event_code = 'sk_bill' GROUP BY ALL),
sl AS (SELECT f.*, k, f.w + to_seconds(CAST(k * 3600 - 360 AS BIGINT)) AS condition_stime,
              least(f.w + to_seconds(CAST((k + 1) * 3600 AS BIGINT)), n.stop) AS condition_etime
       FROM f, n, LATERAL (SELECT unnest(range(CAST(ceil((epoch(n.stop) - epoch(f.w)) / 3600) AS BIGINT))) AS k) x
       WHERE f.w < n.stop)
SELECT app_code, owner_code, event_code, data_source, condition_stime, condition_etime,
       (SELECT count(*) FROM st WHERE st.app_code = sl.app_code AND st.owner_code = sl.owner_code AND create_time >= sl.condition_stime AND create_time < sl.condition_etime) AS data_count,
       1 AS status
FROM sl
