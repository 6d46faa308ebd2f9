WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18])) AS window_start, artist, song
    FROM {{plays}}
)
SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, artist NULLS FIRST, song
       ))::INT AS position,
       artist, song,
       count(*) AS plays
FROM windowed
GROUP BY window_start, artist, song
QUALIFY position <= 20
