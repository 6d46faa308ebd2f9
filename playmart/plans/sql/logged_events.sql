-- Numbers are cast from their JSON text, in which a quoted number keeps its quotes and fails.
SELECT file_path,
       line_no,
       record,
       record ->> 'artist' AS artist,
       record ->> 'auth' AS auth,
       record ->> 'firstName' AS firstname,
       record ->> 'gender' AS gender,
       try_cast(regexp_extract((record -> 'itemInSession')::TEXT, '^-?\d+$') AS BIGINT) AS iteminsession,
       record ->> 'lastName' AS lastname,
       try_cast((record -> 'length')::TEXT AS DOUBLE) AS length,
       record ->> 'level' AS level,
       record ->> 'location' AS location,
       record ->> 'method' AS method,
       record ->> 'page' AS page,
       try_cast((record -> 'registration')::TEXT AS DOUBLE) AS registration,
       try_cast(regexp_extract((record -> 'sessionId')::TEXT, '^-?\d+$') AS BIGINT) AS sessionid,
       record ->> 'song' AS song,
       try_cast(regexp_extract((record -> 'status')::TEXT, '^-?\d+$') AS INT) AS status,
       try_cast(regexp_extract((record -> 'ts')::TEXT, '^-?\d+$') AS BIGINT) AS ts,
       record ->> 'userAgent' AS useragent,
       record ->> 'userId' AS userid
FROM (
    SELECT file_path, line_no, unnest(coalesce(objects, [NULL])) AS record
    FROM {{json_lines}}
    WHERE source = 'log' AND regexp_full_match(file_path, 'log_data(/[^/]+){3}')
)
