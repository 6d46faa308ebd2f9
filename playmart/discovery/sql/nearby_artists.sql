WITH homes AS (SELECT artist_id, latitude, longitude FROM {{artist_master_records}} WHERE latitude IS NOT NULL),
pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id,
           round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))))::BIGINT AS metres
    FROM homes a JOIN homes b ON a.artist_id <> b.artist_id
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY metres, other_artist_id))::INT AS position,
       other_artist_id, metres
FROM pairs
QUALIFY position <= 10
