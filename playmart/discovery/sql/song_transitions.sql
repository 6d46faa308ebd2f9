SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song))::INT AS position,
       next_artist, next_song,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM {{neighbouring_plays}}
WHERE artist <> next_artist OR song <> next_song
GROUP BY artist, song, next_artist, next_song
QUALIFY position <= 5
