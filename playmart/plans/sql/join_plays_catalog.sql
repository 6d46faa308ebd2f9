SELECT artist, song, length, * EXCLUDE (artist, song, length, epoch_seconds, utc_text)
FROM {{plays}}
JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
