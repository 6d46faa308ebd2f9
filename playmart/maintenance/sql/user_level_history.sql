WITH levels AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_batch)
    WHERE userid <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id,
       (row_number() OVER by_time)::INT AS version,
       level,
       ts AS valid_from,
       lead(ts) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY user_id ORDER BY ts)
