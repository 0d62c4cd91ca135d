WITH p AS (
  SELECT topic, "partition", "offset", broker_time, json_extract_string(value, '$.unique_id') AS unique_id, json_extract_string(value, '$.app_code') AS app_code, json_extract_string(value, '$.owner_code') AS owner_code, json_extract_string(value, '$.event_code') AS event_code, TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id, TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) AS user_id, TRY_CAST(json_extract_string(value, '$.billt_id') AS BIGINT) AS billt_id, TRY_CAST(json_extract_string(value, '$.biz_id') AS BIGINT) AS biz_id, TRY_CAST(json_extract_string(value, '$.create_by') AS BIGINT) AS create_by, TRY_CAST(json_extract_string(value, '$.money') AS DECIMAL(20,2)) AS money, TRY_CAST(json_extract_string(value, '$.money_before') AS DECIMAL(20,2)) AS money_before, TRY_CAST(json_extract_string(value, '$.money_after') AS DECIMAL(20,2)) AS money_after, json_extract_string(value, '$.intro') AS intro, try_strptime(substr(json_extract_string(value, '$.create_time'), 1, 19), '%Y-%m-%d %H:%M:%S') AS create_time
  FROM (SELECT topic, "partition", "offset", broker_time, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS value FROM messages) m WHERE topic IN ('sk_bill', 'sk_bill_re_data') AND value IS NOT NULL
),
n AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.unique_id = p.unique_id)),
f AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY broker_time, "partition", "offset") AS rn FROM n)
SELECT topic, "partition", "offset", unique_id, app_code, owner_code, event_code, id, user_id, billt_id, biz_id, create_by, money, money_before, money_after, intro, create_time FROM f WHERE rn = 1
