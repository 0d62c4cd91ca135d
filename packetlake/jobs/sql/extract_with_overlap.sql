WITH st AS (SELECT unique_id, app_code, owner_code, event_code, id, user_id, billt_id, biz_id, create_by, money, money_before, money_after, intro, create_time FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, event_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, create_by NULLS FIRST, money_before NULLS FIRST, money_after NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn FROM ledger) t WHERE rn = 1),
r AS (SELECT *, floor((epoch(create_time) - epoch(TIMESTAMP '2024-06-01 00:00:00')) / 3600) AS k FROM st
      WHERE create_time >= TIMESTAMP '2024-06-01 00:00:00' AND create_time < TIMESTAMP '2024-06-02 00:00:00')
SELECT CAST(TIMESTAMP '2024-06-01 00:00:00' + to_seconds(CAST(k * 3600 - CASE WHEN k > 0 THEN 360 ELSE 0 END AS BIGINT)) AS TIMESTAMP) AS first_slice_start, unique_id, app_code, owner_code, event_code, id, user_id, billt_id, biz_id, create_by, money, money_before, money_after, intro, create_time FROM r
