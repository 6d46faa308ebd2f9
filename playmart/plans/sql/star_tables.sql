SELECT * FROM {{catalog_tables}}
UNION ALL BY NAME
SELECT * FROM {{activity_tables}}
