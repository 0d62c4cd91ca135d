WITH env AS (
  SELECT * FROM (SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS value FROM cdc_messages) c
  WHERE value IS NOT NULL
),
kept AS (
  SELECT * FROM env WHERE value->>'table' = 'sk_bill' AND coalesce(TRY_CAST(value->>'isDdl' AS BOOLEAN), false) = false
    AND value->>'type' IN ('INSERT', 'UPDATE')
),
el AS (
  SELECT value->>'database' AS database, TRY_CAST(value->>'id' AS BIGINT) AS envelope_id, TRY_CAST(value->>'es' AS BIGINT) AS es,
         CAST(pos AS INTEGER) AS pos, json_extract(value, '$.data[' || pos || ']') AS r
  FROM kept, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(value->'data'), 0) AS BIGINT))) AS pos) x
),
fl AS (SELECT database, envelope_id, es, pos, TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id, TRY_CAST(json_extract_string(r, '$.user_id') AS BIGINT) AS user_id, TRY_CAST(json_extract_string(r, '$.billt_id') AS BIGINT) AS billt_id, TRY_CAST(json_extract_string(r, '$.biz_id') AS BIGINT) AS biz_id, TRY_CAST(json_extract_string(r, '$.create_by') AS BIGINT) AS create_by, TRY_CAST(json_extract_string(r, '$.money') AS DECIMAL(20,2)) AS money, TRY_CAST(json_extract_string(r, '$.money_before') AS DECIMAL(20,2)) AS money_before, TRY_CAST(json_extract_string(r, '$.money_after') AS DECIMAL(20,2)) AS money_after, json_extract_string(r, '$.intro') AS intro, try_strptime(substr(json_extract_string(r, '$.create_time'), 1, 19), '%Y-%m-%d %H:%M:%S') AS create_time FROM el)
SELECT * FROM fl
