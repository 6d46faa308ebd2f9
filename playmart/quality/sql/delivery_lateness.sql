SELECT days_late, events, plays, sum(events) OVER (ORDER BY days_late) / sum(events) OVER () AS arrived_share
FROM (
    SELECT (file_date - epoch_ms(ts)::DATE)::INT AS days_late,
           count(*) AS events,
           count(song || userid || firstname || lastname) FILTER (page = 'NextSong') AS plays
    FROM activity_log
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
