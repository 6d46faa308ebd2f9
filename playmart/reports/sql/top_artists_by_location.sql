WITH counts AS (
    SELECT location, artist_id, count(*) AS facts, count(DISTINCT userid) AS listeners
    FROM {{join_plays_catalog}}
    WHERE location IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ALL
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY facts DESC, artist_id))::INT AS position,
       artist_id, facts, listeners,
       facts / sum(facts) OVER (PARTITION BY location) AS share,
       share / (sum(facts) OVER (PARTITION BY artist_id) / sum(facts) OVER ()) AS lift
FROM counts
QUALIFY position <= 10
