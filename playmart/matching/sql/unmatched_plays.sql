WITH misses AS (
    SELECT artist, song, length, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM {{plays}}
    ANTI JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
    GROUP BY ALL
)
SELECT artist, song, length,
       CASE WHEN artist IS NULL OR length IS NULL THEN 'missing_key'
            WHEN EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song) THEN 'length_differs'
            WHEN EXISTS (FROM song_catalog WHERE artist_name = artist) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       plays, listeners
FROM misses
