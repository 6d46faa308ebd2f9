-- Numbers are cast from their JSON text, in which a quoted number keeps its quotes and fails.
SELECT record ->> 'artist_id' AS artist_id,
       try_cast((record -> 'artist_latitude')::TEXT AS DOUBLE) AS artist_latitude,
       record ->> 'artist_location' AS artist_location,
       try_cast((record -> 'artist_longitude')::TEXT AS DOUBLE) AS artist_longitude,
       record ->> 'artist_name' AS artist_name,
       try_cast((record -> 'duration')::TEXT AS DOUBLE) AS duration,
       record ->> 'song_id' AS song_id,
       record ->> 'title' AS title,
       try_cast(regexp_extract((record -> 'year')::TEXT, '^-?\d+$') AS INT) AS year
FROM (
    SELECT unnest(coalesce(objects, [NULL])) AS record
    FROM {{json_lines}}
    WHERE source = 'catalog' AND regexp_full_match(file_path, 'song_data(/[^/]+){4}')
)
