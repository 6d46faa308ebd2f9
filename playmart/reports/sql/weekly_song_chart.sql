WITH counts AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id,
           count(*) AS facts, count(DISTINCT userid) AS listeners
    FROM {{join_plays_catalog}}
    WHERE song_id IS NOT NULL
    GROUP BY ALL
),
chart AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY facts DESC, song_id))::INT AS position,
           song_id, facts, listeners
    FROM counts
    QUALIFY position <= 100
)
SELECT *,
       (SELECT past.position FROM chart AS past
        WHERE past.song_id = chart.song_id AND past.week_start = chart.week_start - 7) AS previous_position,
       (SELECT count(*) FROM chart AS past
        WHERE past.song_id = chart.song_id AND past.week_start <= chart.week_start) AS weeks_on_chart
FROM chart
