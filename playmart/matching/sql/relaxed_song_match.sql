SELECT artist, song, length, song_id, abs(duration - length) AS gap_seconds, plays
FROM {{unmatched_plays}}
JOIN song_catalog
  ON [trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') FOR name IN [artist, song]]
   = [trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') FOR name IN [artist_name, title]]
WHERE artist IS NOT NULL AND song_id IS NOT NULL AND isfinite(duration) AND abs(duration - length) <= 1
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY abs(duration - length), song_id) = 1
