SELECT ts,
       start_time,
       strftime(start_time, '%H')::INT AS hour,
       strftime(start_time, '%d')::INT AS day,
       strftime(start_time, '%V')::INT AS week,
       strftime(start_time, '%m')::INT AS month,
       strftime(start_time, '%Y')::INT AS year,
       strftime(start_time, '%w')::INT + 1 AS weekday
FROM {{derive_event_time}}
