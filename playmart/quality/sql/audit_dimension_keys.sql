WITH facts AS {{fact_songplays}},
dimension_keys(name, id) AS (
    SELECT 'songs', song_id FROM {{dim_songs}}
    UNION ALL SELECT 'artists', artist_id FROM {{dim_artists}}
    UNION ALL SELECT 'users', user_id FROM {{dim_users}}
    UNION ALL SELECT 'time', start_time::TEXT FROM {{dim_time}}
),
fact_keys(name, id) AS (
    SELECT 'songs', song_id FROM facts
    UNION ALL SELECT 'artists', artist_id FROM facts
    UNION ALL SELECT 'users', user_id FROM facts
    UNION ALL SELECT 'time', start_time::TEXT FROM facts
),
repeated AS (SELECT name, id FROM dimension_keys GROUP BY ALL HAVING count(*) > 1),
orphans AS (SELECT * FROM fact_keys ANTI JOIN dimension_keys USING (name, id)),
unused AS (SELECT * FROM dimension_keys ANTI JOIN fact_keys USING (name, id)),
joined AS (SELECT * FROM fact_keys JOIN dimension_keys USING (name, id))
SELECT dimension,
       (SELECT count(*) FROM dimension_keys WHERE name = dimension) AS dimension_rows,
       (SELECT count(*) - count(id) FROM dimension_keys WHERE name = dimension) AS null_key_rows,
       (SELECT count(DISTINCT id) FROM dimension_keys WHERE name = dimension) AS distinct_keys,
       (SELECT count(id) FROM repeated WHERE name = dimension) AS repeated_keys,
       (SELECT count(*) FROM orphans WHERE name = dimension) AS orphan_facts,
       (SELECT count(DISTINCT id) FROM unused WHERE name = dimension) AS unused_keys,
       (SELECT count(*) FROM joined WHERE name = dimension) AS joined_rows
FROM (VALUES ('songs'), ('artists'), ('users'), ('time')) AS dimensions(dimension)
