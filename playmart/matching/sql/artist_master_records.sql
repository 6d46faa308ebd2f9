WITH records AS (SELECT DISTINCT * FROM song_catalog WHERE artist_id <> ''),
totals AS (
    SELECT artist_id, count(DISTINCT nullif(artist_name, '')) AS name_variants, count(DISTINCT song_id) AS songs
    FROM records
    GROUP BY artist_id
),
names AS (
    SELECT artist_id, artist_name AS name
    FROM records
    WHERE artist_name <> ''
    GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location
    FROM records
    WHERE artist_location <> ''
    GROUP BY artist_id, artist_location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM records
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY artist_id, artist_latitude, artist_longitude
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, name_variants, songs
FROM totals
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN positions USING (artist_id)
