WITH numbered AS (
    SELECT userid, sessionid, iteminsession, min(file_date) AS delivered_on
    FROM activity_log
    WHERE userid <> '' AND sessionid IS NOT NULL AND iteminsession >= 0
    GROUP BY ALL
),
gaps AS (
    SELECT (userid, sessionid) AS session,
           min(delivered_on) OVER (PARTITION BY userid, sessionid) AS file_date,
           iteminsession - 1
               - lag(iteminsession, 1, -1) OVER (PARTITION BY userid, sessionid ORDER BY iteminsession) AS skipped
    FROM numbered
)
SELECT file_date,
       count(DISTINCT session) AS sessions,
       count(DISTINCT session) FILTER (skipped > 0) AS sessions_with_gaps,
       count(*) AS received_events,
       sum(skipped)::BIGINT AS lost_events
FROM gaps
GROUP BY file_date
