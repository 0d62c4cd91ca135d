WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1 AND create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP) AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
),
nw AS (
  SELECT *, regexp_replace(replace(replace(replace(intro, ',', ''), '提现成功', ''), '元', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS wt
  FROM rl
),
kept AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, biz_id,
         CASE WHEN billt_id = 14 THEN CASE WHEN wt = '' THEN CAST(0 AS DECIMAL(20,2)) ELSE -CAST(wt AS DECIMAL(20,2)) END
              WHEN billt_id IN (11, 15) THEN CAST(0 AS DECIMAL(20,2)) ELSE money END AS money,
         intro, create_time
  FROM nw
  WHERE billt_id <> 14 OR wt = '' OR (regexp_full_match(wt, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(wt AS DECIMAL(20,2)) IS NOT NULL)
)
SELECT * FROM kept
