WITH received AS (
    SELECT DISTINCT * EXCLUDE (file_date) FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_batch)
),
both_sides AS (
    SELECT side, year(epoch_ms(ts - ts % 1000))::INT AS year, month(epoch_ms(ts - ts % 1000))::INT AS month,
           (start_time, userid, sessionid, song_id, artist_id, level, location, useragent) AS fact
    FROM (
        SELECT 'stored' AS side, * FROM {{join_plays_catalog}}
        UNION ALL BY NAME
        (WITH activity_log AS (SELECT * FROM received) SELECT 'due' AS side, * FROM {{join_plays_catalog}})
    )
),
stored AS (SELECT year, month, fact FROM both_sides WHERE side = 'stored'),
due AS (SELECT year, month, fact FROM both_sides WHERE side = 'due')
SELECT year, month,
       count(*) FILTER (side = 'stored') AS stored_facts,
       count(*) FILTER (side = 'due') AS due_facts,
       count(*) FILTER (side = 'missing') AS missing_facts,
       count(*) FILTER (side = 'surplus') AS surplus_facts
FROM (
    SELECT * FROM both_sides
    UNION ALL
    SELECT 'missing', * FROM (SELECT * FROM due EXCEPT ALL SELECT * FROM stored)
    UNION ALL
    SELECT 'surplus', * FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM due)
)
GROUP BY year, month
