WITH ranked AS (
    SELECT song_id, title, artist_id, year, duration, file_date,
           row_number() OVER (
               PARTITION BY song_id
               ORDER BY file_date DESC NULLS LAST, year DESC NULLS LAST, duration DESC NULLS LAST,
                        title DESC NULLS LAST, artist_id DESC NULLS LAST
           ) AS place
    FROM (SELECT * FROM song_catalog UNION ALL BY NAME SELECT * FROM catalog_batch)
    WHERE song_id IS NOT NULL
),
stored AS (SELECT * FROM ranked WHERE file_date IS NULL QUALIFY place = min(place) OVER (PARTITION BY song_id))
SELECT merged.* EXCLUDE (file_date, place),
       CASE WHEN stored.song_id IS NULL THEN 'inserted'
            WHEN (stored.title, stored.artist_id, stored.year, stored.duration)
                 IS DISTINCT FROM (merged.title, merged.artist_id, merged.year, merged.duration) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ranked AS merged
LEFT JOIN stored ON stored.song_id = merged.song_id
WHERE merged.place = 1
