SELECT song_id, title, artist_id, year, duration FROM song_catalog GROUP BY ALL
