SELECT 'users' AS table_name, * FROM {{dim_users}}
UNION ALL BY NAME
SELECT 'time' AS table_name, * FROM {{dim_time}}
UNION ALL BY NAME
SELECT 'songplays' AS table_name, * FROM {{fact_songplays}}
