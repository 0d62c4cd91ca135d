SELECT topic, "partition", "offset", value FROM (SELECT topic, "partition", "offset", broker_time, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS value FROM messages) m
WHERE value IS NOT NULL AND regexp_replace(json_extract_string(value, '$.event_code'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = 'sk_bill'
