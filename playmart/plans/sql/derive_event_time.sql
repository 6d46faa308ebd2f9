SELECT *,
       ts / 1000 AS epoch_seconds,
       strftime(make_timestamp(ts // 1000 * 1000000), '%Y-%m-%d %H:%M:%S') AS utc_text,
       timezone('America/Los_Angeles', timezone('UTC', make_timestamp(ts // 1000 * 1000000))) AS start_time
FROM activity_log
