WITH number_keys(source, json_key, kind) AS (
    VALUES ('catalog', 'artist_latitude', 'double'), ('catalog', 'artist_longitude', 'double'),
           ('catalog', 'duration', 'double'), ('catalog', 'year', 'int'),
           ('log', 'itemInSession', 'bigint'), ('log', 'length', 'double'), ('log', 'registration', 'double'),
           ('log', 'sessionId', 'bigint'), ('log', 'status', 'int'), ('log', 'ts', 'bigint')
)
SELECT source, file_path, line_no, 'malformed' AS reason, NULL AS bad_fields, line_text
FROM {{json_lines}}
WHERE objects IS NULL
UNION ALL
SELECT source, file_path, line_no, 'mistyped', string_agg(DISTINCT json_key, ',' ORDER BY json_key), line_text
FROM {{json_members}}
JOIN number_keys USING (source, json_key)
WHERE json_text <> 'null'
  AND NOT CASE kind
      WHEN 'double' THEN regexp_matches(json_text, '^-?\d')
      WHEN 'int' THEN regexp_full_match(json_text, '-?\d+') AND try_cast(json_text AS INT) IS NOT NULL
      ELSE regexp_full_match(json_text, '-?\d+') AND try_cast(json_text AS BIGINT) IS NOT NULL END
GROUP BY source, file_path, line_no, line_text
