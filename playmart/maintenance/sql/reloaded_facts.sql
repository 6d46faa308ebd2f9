-- The fact table after March 2019 is reloaded, without the ids, which are free for reloaded facts.
WITH reloaded AS (
    SELECT DISTINCT * EXCLUDE (file_date)
    FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_batch)
    WHERE strftime(epoch_ms(ts), '%Y-%m') = '2019-03'
    UNION ALL
    SELECT * EXCLUDE (file_date) FROM activity_log WHERE strftime(epoch_ms(ts), '%Y-%m') <> '2019-03'
)
SELECT * EXCLUDE (songplay_id)
FROM (WITH activity_log AS (SELECT * FROM reloaded) SELECT * FROM {{fact_songplays}})
