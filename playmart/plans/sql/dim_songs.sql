-- An empty artist_id shares its folder with null, and so reads back as null.
SELECT * REPLACE (nullif(artist_id, '') AS artist_id) FROM {{distinct_projection}}
