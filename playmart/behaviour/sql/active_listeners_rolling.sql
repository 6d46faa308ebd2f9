WITH active AS (
    SELECT DISTINCT userid, start_time::DATE AS day, min(start_time::DATE) OVER (PARTITION BY userid) AS first_day
    FROM {{plays}}
)
SELECT play_date,
       count(DISTINCT userid) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT userid) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT userid) AS listeners_28d,
       count(DISTINCT userid) FILTER (first_day = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM active)
JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
