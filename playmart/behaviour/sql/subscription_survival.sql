WITH events AS (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_batch),
closings AS (SELECT * FROM events WHERE page = 'CloseAccount'),
subscriptions AS (
    SELECT least(valid_to, (SELECT min(ts) FROM closings WHERE userid = user_id AND ts >= valid_from)) AS ended_at,
           (SELECT max(ts) FROM events WHERE userid = user_id) AS last_seen,
           valid_from
    FROM {{user_level_history}}
    WHERE level = 'paid' AND version > 1
),
ages AS (
    SELECT (coalesce(ended_at, last_seen) - valid_from) // 86400000 AS age_days,
           count(ended_at) AS ended, count(*) - count(ended_at) AS censored
    FROM subscriptions
    GROUP BY ALL
),
risks AS (
    SELECT age_days, (sum(ended + censored) OVER (ORDER BY age_days DESC))::BIGINT AS at_risk, ended, censored
    FROM ages
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY age_days) AS survival FROM risks
