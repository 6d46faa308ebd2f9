WITH facts AS {{fact_songplays}}
SELECT 'songplays' AS table_name, * FROM facts WHERE year >= 2019 OR year IS NULL
UNION ALL BY NAME
SELECT 'time' AS table_name, * FROM {{dim_time}} WHERE year >= 2019 OR year IS NULL
UNION ALL BY NAME
SELECT 'daily_totals' AS table_name, start_time::DATE AS play_date, year, month, song_id, artist_id, level,
       count(*) AS facts
FROM facts
WHERE year < 2019
GROUP BY ALL
