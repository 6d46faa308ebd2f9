WITH stored AS {{fact_songplays}},
delivered AS (SELECT * EXCLUDE (file_date) FROM activity_batch),
seen AS (SELECT * EXCLUDE (file_date) FROM activity_log),
unseen AS (SELECT * FROM delivered ANTI JOIN seen ON delivered IS NOT DISTINCT FROM seen),
added AS (WITH activity_log AS (SELECT * FROM unseen) SELECT * FROM {{fact_songplays}})
SELECT * FROM stored
UNION ALL
SELECT * REPLACE (songplay_id + (SELECT count(*) FROM stored) AS songplay_id) FROM added
