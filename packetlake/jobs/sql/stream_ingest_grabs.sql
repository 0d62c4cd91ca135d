WITH p AS (
  SELECT topic, "partition", "offset", broker_time, json_extract_string(value, '$.unique_id') AS unique_id, json_extract_string(value, '$.app_code') AS app_code, json_extract_string(value, '$.owner_code') AS owner_code, json_extract_string(value, '$.event_code') AS event_code, TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id, TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) AS user_id, TRY_CAST(json_extract_string(value, '$.redb_id') AS BIGINT) AS redb_id, TRY_CAST(json_extract_string(value, '$.bill_id') AS BIGINT) AS bill_id, TRY_CAST(json_extract_string(value, '$.create_by') AS BIGINT) AS create_by, TRY_CAST(json_extract_string(value, '$.money') AS DECIMAL(20,2)) AS money, TRY_CAST(json_extract_string(value, '$.order') AS INTEGER) AS order, try_strptime(substr(json_extract_string(value, '$.create_time'), 1, 19), '%Y-%m-%d %H:%M:%S') AS create_time
  FROM (SELECT topic, "partition", "offset", broker_time, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS value FROM messages) m WHERE topic IN ('sk_redbonus_grab') AND value IS NOT NULL
),
k AS (SELECT * REPLACE ('sk_redbonus_grab' AS event_code) FROM p WHERE regexp_replace(event_code, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = 'sk_redbonus_grab')
SELECT "unique_id", "app_code", "owner_code", "event_code", "id", "user_id", "redb_id", "bill_id", "create_by", "money", "order", "create_time" FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn FROM k) t WHERE rn = 1
