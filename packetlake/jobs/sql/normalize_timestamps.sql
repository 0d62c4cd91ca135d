WITH r AS (SELECT topic, "partition", "offset", json_extract_string(value, '$.create_time') AS raw FROM (SELECT topic, "partition", "offset", broker_time, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS value FROM messages) m WHERE topic = 'sk_bill' AND value IS NOT NULL),
q AS (SELECT *, CASE WHEN substr(raw, 1, 19) = '0000-00-00 00:00:00' THEN NULL ELSE
        coalesce(try_strptime(substr(raw, 1, 19), '%Y-%m-%d %H:%M:%S'), try_strptime(raw, '%Y-%m-%d'), try_strptime(raw, '%Y%m%d%H%M')) END AS parsed FROM r)
SELECT topic, "partition", "offset", raw, parsed, strftime(parsed, '%Y-%m-%d %H:%M:%S') AS formatted FROM q
