SELECT artist, song, lead(artist) OVER in_session AS next_artist, lead(song) OVER in_session AS next_song
FROM (
    SELECT DISTINCT userid, sessionid, ts, artist, song
    FROM {{plays}}
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL
)
WINDOW in_session AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
