SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, month, day,
       grouping(level) = 1 AS all_levels,
       level,
       count(*) AS facts,
       count(DISTINCT userid) AS listeners,
       count(DISTINCT song_id) AS songs
FROM (
    SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, day(start_time)::INT AS day,
           level, userid, song_id
    FROM {{join_plays_catalog}}
)
GROUP BY ROLLUP (year, month, day), ROLLUP (level)
HAVING count(*) > 0
