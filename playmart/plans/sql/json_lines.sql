-- Every line of a .json file that is not blank, with its objects; they are null if it is malformed.
WITH lines AS (
    SELECT 'catalog' AS source, * FROM catalog_lines
    UNION ALL
    SELECT 'log' AS source, * FROM log_lines
),
parsed AS (
    SELECT *,
           try_cast(line_text AS JSON) AS document,
           CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END AS items
    FROM lines
    WHERE file_path LIKE '%.json' AND NOT regexp_full_match(line_text, '[ \t\r]*')
)
SELECT source, file_path, line_no, line_text,
       CASE WHEN len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items) THEN items END AS objects
FROM parsed
