WITH marked AS (
    SELECT file_date,
           row_number() OVER (PARTITION BY row(*COLUMNS(* EXCLUDE file_date)) ORDER BY file_date) > 1 AS repeated,
           epoch_ms(ts)::DATE < file_date AS late,
           page = 'NextSong' AS on_play_page,
           ts IS NOT NULL AND song IS NOT NULL AND userid IS NOT NULL
               AND firstname IS NOT NULL AND lastname IS NOT NULL AS complete,
           (SELECT count(*) FROM song_catalog WHERE artist = artist_name AND song = title AND length = duration) AS hits
    FROM activity_log
)
SELECT file_date,
       count(*) AS log_rows,
       count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (on_play_page AND NOT complete) AS incomplete_rows,
       count(*) FILTER (on_play_page AND complete) AS plays,
       count(*) FILTER (on_play_page AND complete AND hits = 0) AS unmatched_plays,
       sum(if(on_play_page AND complete, greatest(hits - 1, 0), 0))::BIGINT AS surplus_facts,
       sum(if(on_play_page AND complete, hits, 0))::BIGINT AS facts
FROM marked
GROUP BY file_date
