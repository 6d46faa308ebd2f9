WITH waiting AS (
    SELECT * FROM {{plays}}
    ANTI JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
),
offered AS (
    SELECT artist_name, title, duration, song_id, artist_id, min(file_date) AS delivered_on
    FROM catalog_batch
    GROUP BY ALL
)
SELECT start_time, userid AS user_id, level, sessionid AS session_id, song_id, artist_id, delivered_on
FROM waiting
JOIN offered ON artist = artist_name AND song = title AND length = duration
