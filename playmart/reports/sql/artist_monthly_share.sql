WITH credits AS (
    SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, userid,
           (SELECT min(artist_id) FROM song_catalog
            WHERE artist = artist_name AND song = title AND length = duration AND artist_id <> '') AS payee
    FROM {{plays}}
    WHERE level = 'paid'
),
weighed AS (
    SELECT *,
           1 / count(*) OVER in_month AS pooled_weight,
           1 / count(*) OVER (PARTITION BY year, month, userid) / count(DISTINCT userid) OVER in_month AS own_weight
    FROM credits
    WHERE payee IS NOT NULL
    WINDOW in_month AS (PARTITION BY year, month)
)
SELECT year, month, payee AS artist_id,
       count(*) AS plays, sum(pooled_weight) AS pooled_share, sum(own_weight) AS listener_share
FROM weighed
GROUP BY ALL
