WITH facts AS (
  SELECT 'l' AS fact, unique_id, app_code, owner_code, user_id, money, create_time, landed_at FROM ledger
  UNION ALL SELECT 'p', unique_id, app_code, owner_code, user_id, money, create_time, landed_at FROM packets
  UNION ALL SELECT 'g', unique_id, app_code, owner_code, user_id, money, create_time, landed_at FROM grabs),
firsts AS (SELECT *, row_number() OVER (PARTITION BY fact, unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code, owner_code, user_id, create_time) AS rn FROM facts)
SELECT app_code, owner_code, CAST(create_time AS DATE) AS create_date, count(*) FILTER (fact = 'l') AS late_entries,
       CAST(coalesce(sum(money) FILTER (fact = 'l'), 0) AS DECIMAL(32,2)) AS late_money,
       count(*) FILTER (fact = 'p') AS late_packets, count(*) FILTER (fact = 'g') AS late_grabs, max(landed_at) AS last_landed_at
FROM firsts WHERE rn = 1 AND user_id >= 0 AND owner_code <> '' AND landed_at >= date_trunc('day', create_time) + INTERVAL 1471 MINUTE
GROUP BY ALL
