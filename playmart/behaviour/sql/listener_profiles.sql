WITH listens AS (SELECT *, userid AS user_id, start_time::DATE AS day FROM {{plays}}),
volume AS (
    SELECT user_id,
           count(*) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays,
           sum(if(length BETWEEN 1 AND 86400, length, 0)) AS seconds,
           min(day) AS first_date,
           max(day) AS last_date,
           count(DISTINCT day) AS active_days
    FROM listens
    GROUP BY user_id
),
days AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS streak
    FROM listens
    GROUP BY user_id, day
),
streaks AS (SELECT user_id, count(*) AS days FROM days GROUP BY user_id, streak),
favourites AS (SELECT user_id, artist, count(artist) AS times FROM listens GROUP BY ALL)
SELECT *
FROM volume
JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY user_id) USING (user_id)
JOIN (
    SELECT user_id, count(artist) AS artists, first(artist ORDER BY times DESC, artist) AS top_artist
    FROM favourites
    GROUP BY user_id
) USING (user_id)
