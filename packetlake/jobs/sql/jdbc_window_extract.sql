WITH b AS (SELECT greatest(TIMESTAMPTZ '2024-06-01 00:00:00+00', min(create_time)) AS s,
                  least(TIMESTAMPTZ '2024-06-02 00:00:00+00', max(create_time) + INTERVAL 1 SECOND) AS e FROM ledger),
r AS (SELECT l.*, b.s, b.e, floor((epoch(l.create_time) - epoch(b.s)) / 600) AS k FROM ledger l, b WHERE l.create_time >= b.s AND l.create_time < b.e)
SELECT s + to_seconds(CAST(k * 600 AS BIGINT)) AS slice_start, least(s + to_seconds(CAST((k + 1) * 600 AS BIGINT)), e) AS slice_end,
       unique_id, app_code, owner_code, event_code, id, user_id, billt_id, biz_id, create_by, money, money_before, money_after, intro, create_time FROM r
