WITH e AS (SELECT * FROM (SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS value FROM cdc_messages) c WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", value->>'database' AS database, value->>'type' AS type, CAST(value->>'es' AS BIGINT) AS es,
       CAST(value->>'id' AS BIGINT) AS envelope_id, CAST(coalesce(json_array_length(value->'data'), 0) AS INTEGER) AS row_count
FROM e WHERE value->>'table' = 'sk_bill' AND coalesce(CAST(value->>'isDdl' AS BOOLEAN), false) = false AND value->>'type' IN ('INSERT', 'UPDATE')
