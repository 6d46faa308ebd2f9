WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
    FROM song_catalog
    WHERE artist_id <> ''
),
reach(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, onward.artist_id
    FROM reach
    JOIN credits AS here ON here.artist_id = reach.other_id
    JOIN credits AS onward ON onward.name = here.name
)
SELECT reach.artist_id,
       min(other_id) AS group_id,
       count(DISTINCT other_id) AS group_ids,
       count(DISTINCT name) AS group_names
FROM reach
JOIN credits ON credits.artist_id = other_id
GROUP BY reach.artist_id
