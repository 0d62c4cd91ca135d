WITH tenants AS (
  SELECT app_code, owner_code, min(CAST(create_time AS DATE)) AS create_date
  FROM members WHERE user_id >= 0 AND owner_code <> '' AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
  GROUP BY ALL
),
spine AS (
  SELECT t.app_code, t.owner_code, CAST(d.d AS DATE) AS create_date, f.user_flag
  FROM tenants t,
       LATERAL (SELECT unnest(generate_series(CAST(greatest(t.create_date, DATE '2024-06-01') AS TIMESTAMP), CAST(DATE '2024-07-01' AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d) d,
       (SELECT unnest([1, 2, 3]) AS user_flag) f
  WHERE greatest(t.create_date, DATE '2024-06-01') < DATE '2024-07-01'
)
SELECT * FROM spine
