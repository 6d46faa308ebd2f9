WITH songs AS (
    SELECT song_id, count(ts) AS facts, count(DISTINCT userid) AS listeners, max(ts) AS last_ts
    FROM (SELECT DISTINCT song_id FROM song_catalog WHERE song_id IS NOT NULL)
    LEFT JOIN {{join_plays_catalog}} USING (song_id)
    GROUP BY song_id
)
SELECT *,
       rank() OVER (ORDER BY facts DESC) AS popularity_rank,
       sum(facts) OVER (ORDER BY facts DESC) / nullif(sum(facts) OVER (), 0) AS cumulative_share
FROM songs
