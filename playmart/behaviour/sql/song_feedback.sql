WITH reactions AS (
    SELECT DISTINCT userid, sessionid, ts, page
    FROM activity_log
    WHERE page IN ('Like', 'Dislike') AND userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
),
credited AS (
    SELECT reactions.page, play.artist, play.song
    FROM reactions
    LEFT JOIN {{plays}} AS play
      ON play.userid = reactions.userid AND play.sessionid = reactions.sessionid AND play.ts <= reactions.ts
    QUALIFY row_number() OVER (
        PARTITION BY reactions ORDER BY play.ts DESC, play.song DESC, play.artist DESC NULLS LAST
    ) = 1
)
SELECT artist, song, count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes
FROM credited
GROUP BY ALL
