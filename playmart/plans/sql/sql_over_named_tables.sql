SELECT source, artist_id, level, count(*) AS facts, count(DISTINCT userid) AS listeners
FROM (
    SELECT 'activity_log' AS source, * FROM {{plays}}
    UNION ALL
    SELECT 'activity_batch' AS source, * FROM {{delivered_plays}}
)
JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
GROUP BY ALL
