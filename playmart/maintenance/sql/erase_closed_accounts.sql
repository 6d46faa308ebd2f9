WITH closed AS (
    SELECT userid AS user_id
    FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_batch)
    WHERE page = 'CloseAccount' AND userid <> ''
),
facts AS {{fact_songplays}}
SELECT 'users' AS table_name, * FROM {{dim_users}} ANTI JOIN closed USING (user_id)
UNION ALL BY NAME
SELECT 'songplays' AS table_name, * FROM facts ANTI JOIN closed USING (user_id)
UNION ALL BY NAME
SELECT 'songplays' AS table_name, * EXCLUDE (user_id, session_id, location, user_agent)
FROM facts SEMI JOIN closed USING (user_id)
