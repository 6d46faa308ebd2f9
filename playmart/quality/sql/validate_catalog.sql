WITH checked AS (
    SELECT song_id,
           NOT coalesce(song_id <> '' AND artist_id <> '' AND title <> '' AND artist_name <> '', false) AS missing_key,
           NOT coalesce(isfinite(duration) AND duration > 0, false) AS bad_duration,
           year <> 0 AND year NOT BETWEEN 1900 AND 2100 AS bad_year,
           (artist_latitude IS NULL) <> (artist_longitude IS NULL)
               OR abs(artist_latitude) > 90 OR abs(artist_longitude) > 180 AS bad_position,
           count(*) OVER (PARTITION BY song_catalog) > 1 AS repeated_row,
           song_id IS NOT NULL
               AND count(DISTINCT (title, artist_id, year, duration)) OVER (PARTITION BY song_id) > 1 AS id_conflict,
           title IS NOT NULL AND duration IS NOT NULL AND artist_name IS NOT NULL
               AND count(DISTINCT song_id) OVER (PARTITION BY title, duration, artist_name) > 1 AS ambiguous_match
    FROM song_catalog
)
SELECT rule, song_id, count(*) AS bad_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE song_id) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
