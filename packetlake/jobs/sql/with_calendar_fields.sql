SELECT unique_id, CAST(hour(create_time) * 60 + minute(create_time) AS INTEGER) AS minute_of_day,
       CAST(dayofweek(create_time) AS INTEGER) AS weekday,
       CAST((dayofyear(CAST(create_time AS DATE) + CAST(6 - isodow(create_time) + 1 AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(minute(create_time) AS INTEGER) AS minute, CAST(second(create_time) AS INTEGER) AS second,
       strftime(create_time, '%Y%m%d') AS ymd, strftime(create_time, '%H') AS hh
FROM ledger
