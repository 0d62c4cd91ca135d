WITH docs AS (
  SELECT topic, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
  FROM (SELECT topic, value FROM messages UNION ALL SELECT topic, value FROM feed_messages UNION ALL SELECT topic, value FROM cdc_messages)),
fields AS (SELECT topic, doc, unnest(json_keys(doc)) AS field FROM docs WHERE json_type(doc) = 'OBJECT'),
kinds AS (SELECT topic, field, json_type(json_extract(doc, '$."' || field || '"')) AS kind FROM fields)
SELECT topic, field, count(*) AS documents, count(*) FILTER (kind = 'NULL') AS nulls, count(*) FILTER (kind = 'VARCHAR') AS texts,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers, count(*) FILTER (kind = 'BOOLEAN') AS booleans,
       count(*) FILTER (kind = 'OBJECT') AS objects, count(*) FILTER (kind = 'ARRAY') AS lists
FROM kinds GROUP BY ALL
