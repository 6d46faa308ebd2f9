WITH song_catalog AS {{read_catalog_json}},
activity_log AS {{read_log_json}}
SELECT * FROM {{activity_tables}}
