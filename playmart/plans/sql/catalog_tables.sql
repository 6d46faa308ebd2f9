SELECT 'songs' AS table_name, * FROM {{dim_songs}}
UNION ALL BY NAME
SELECT 'artists' AS table_name, * FROM {{dim_artists}}
