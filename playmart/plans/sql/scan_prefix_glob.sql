WITH selected AS (SELECT * FROM catalog_lines WHERE starts_with(file_path, 'song_data/A/A/'))
SELECT * FROM (WITH catalog_lines AS (SELECT * FROM selected) SELECT * FROM {{read_catalog_json}})
