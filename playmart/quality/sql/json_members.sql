-- Every top-level key of every object, with the JSON text of its value.
WITH records AS (SELECT * EXCLUDE (objects), unnest(objects) AS record FROM {{json_lines}}),
members AS (SELECT * EXCLUDE (record), unnest(map_entries(record::MAP(TEXT, JSON))) AS entry FROM records)
SELECT * EXCLUDE (entry), entry.key AS json_key, coalesce(entry.value::TEXT, 'null') AS json_text
FROM members
