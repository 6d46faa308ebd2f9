SELECT *
FROM {{derive_event_time}}
WHERE page = 'NextSong'
  AND ts IS NOT NULL AND song IS NOT NULL AND userid IS NOT NULL
  AND firstname IS NOT NULL AND lastname IS NOT NULL
