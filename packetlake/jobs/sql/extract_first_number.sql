SELECT unique_id, intro, coalesce(nullif(regexp_extract(replace(intro, ',', ''), '[0-9]+', 0), ''), '0') AS number_text FROM ledger
