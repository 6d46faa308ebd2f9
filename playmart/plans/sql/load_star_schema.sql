WITH song_catalog AS {{scan_prefix_glob}},
activity_log AS {{scan_month_glob}}
SELECT * FROM {{star_tables}}
