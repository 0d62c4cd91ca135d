SELECT ltrim(md5(app_code || owner_code), '0') AS id, app_code, owner_code, min(CAST(create_time AS DATE)) AS create_date
FROM members WHERE user_id >= 0 AND owner_code <> '' AND create_time < CAST(DATE '2024-07-01' AS TIMESTAMP)
GROUP BY app_code, owner_code
