SELECT artist_name AS artist, title AS song, duration AS length, song_id, artist_id
FROM song_catalog
WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
