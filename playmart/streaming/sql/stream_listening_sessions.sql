WITH gaps AS (
    SELECT userid, ts, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap FROM {{plays}}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS stretch FROM gaps
)
SELECT userid AS user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays
FROM numbered
GROUP BY userid, stretch
