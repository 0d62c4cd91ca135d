SELECT unique_id,
       create_time - to_days(CAST(dayofweek(create_time) AS INTEGER)) AS week_start,
       create_time + to_days(CAST(6 - dayofweek(create_time) AS INTEGER)) AS week_end,
       create_time - to_days(CAST(day(create_time) - 1 AS INTEGER)) AS month_start,
       create_time + to_days(CAST(day(last_day(create_time)) - day(create_time) AS INTEGER)) AS month_end,
       date_trunc('year', create_time) AS year_start,
       make_timestamp(year(create_time), 12, 31, 23, 59, 59) AS year_end
FROM ledger
