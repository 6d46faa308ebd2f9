WITH song_catalog AS {{read_catalog_json}}
SELECT * FROM {{catalog_tables}}
