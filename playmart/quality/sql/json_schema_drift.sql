SELECT source,
       json_key,
       CASE json_text[1] WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
                         WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
       count(*) AS objects,
       min(file_path) AS first_path,
       if(source = 'catalog',
          json_key IN ('artist_id', 'artist_latitude', 'artist_location', 'artist_longitude', 'artist_name',
                       'duration', 'song_id', 'title', 'year'),
          json_key IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
                       'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
                       'userAgent', 'userId')) AS declared
FROM {{json_members}}
GROUP BY ALL
