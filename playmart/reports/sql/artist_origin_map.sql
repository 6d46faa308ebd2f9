WITH placed AS (
    SELECT artist_id, userid,
           abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS on_globe,
           if(on_globe, floor(artist_latitude), NULL)::INT AS cell_latitude,
           if(on_globe, floor(artist_longitude), NULL)::INT AS cell_longitude,
           count(artist_id) OVER (PARTITION BY cell_latitude, cell_longitude, artist_id) AS artist_facts
    FROM {{join_plays_catalog}}
)
SELECT cell_latitude, cell_longitude,
       count(*) AS facts,
       count(DISTINCT artist_id) AS artists,
       count(DISTINCT userid) AS listeners,
       first(artist_id ORDER BY artist_facts DESC, artist_id) AS top_artist_id
FROM placed
GROUP BY ALL
