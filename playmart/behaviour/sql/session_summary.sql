SELECT userid AS user_id,
       sessionid AS session_id,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) AS events,
       count(*) FILTER (is_play) AS plays,
       count(DISTINCT artist) FILTER (is_play) AS artists,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (
    SELECT *, page = 'NextSong' AND song IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL AS is_play
    FROM {{session_events}}
)
GROUP BY ALL
