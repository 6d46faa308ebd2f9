WITH visits AS (
    SELECT userid, sessionid, artist, count(*) OVER (PARTITION BY artist) AS sessions
    FROM {{plays}}
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL
    GROUP BY userid, sessionid, artist
),
pairs AS (
    SELECT own.artist, other.artist AS other_artist,
           count(*) AS shared_sessions,
           count(*) / (any_value(own.sessions + other.sessions) - count(*)) AS similarity
    FROM visits AS own
    JOIN visits AS other USING (userid, sessionid)
    WHERE own.artist <> other.artist
    GROUP BY own.artist, other.artist
    HAVING count(*) >= 2
)
SELECT artist,
       (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist))::INT AS position,
       other_artist, shared_sessions, similarity
FROM pairs
QUALIFY position <= 10
