WITH songs AS (
    SELECT DISTINCT ON (song_id) song_id, title, year AS release_year
    FROM {{dim_songs}}
    ORDER BY song_id, title NULLS LAST, year NULLS LAST
),
artists AS (
    SELECT DISTINCT ON (artist_id) artist_id, name AS artist_name, location AS artist_location
    FROM {{dim_artists}}
    ORDER BY artist_id, name NULLS LAST, location NULLS LAST
),
users AS (
    SELECT DISTINCT ON (user_id) user_id, last_name, first_name, gender
    FROM {{dim_users}}
    ORDER BY user_id, last_name, first_name, gender NULLS LAST
)
SELECT songplay_id, start_time, year, month, user_id, level, song_id, artist_id,
       title, release_year, artist_name, artist_location, last_name, first_name, gender,
       hour(start_time)::INT AS hour,
       dayofweek(start_time)::INT + 1 AS weekday
FROM {{fact_songplays}}
LEFT JOIN songs USING (song_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN users USING (user_id)
