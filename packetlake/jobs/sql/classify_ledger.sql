WITH rl AS (
  SELECT unique_id, app_code, owner_code, id, user_id, billt_id, coalesce(biz_id, 0) AS biz_id,
         coalesce(money, 0) AS money, coalesce(intro, '') AS intro, create_time
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code NULLS FIRST, owner_code NULLS FIRST, id NULLS FIRST, user_id NULLS FIRST, billt_id NULLS FIRST, biz_id NULLS FIRST, intro NULLS FIRST, create_time NULLS FIRST) AS rn
        FROM ledger WHERE user_id >= 0 AND owner_code <> '') t
  WHERE rn = 1 AND create_time >= CAST(DATE '2024-06-01' AS TIMESTAMP) AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
)
SELECT *, billt_id IN (3, 5, 24, 25, 32, 36, 41, 46) AS is_active,
       billt_id IN (8, 9, 16, 19, 20, 21, 22, 23, 27, 28, 30, 31, 38, 43) AS is_reward,
       billt_id IN (8, 9, 31, 38) AS is_commision
FROM rl
