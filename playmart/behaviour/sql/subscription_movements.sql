WITH levels AS (
    SELECT userid, ts, date_trunc('month', start_time) AS period, max(level) = 'paid' AS is_paid
    FROM {{derive_event_time}}
    WHERE userid <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT period,
           count(*) FILTER (is_paid AND was_paid IS NULL) AS first_seen_paid,
           count(*) FILTER (is_paid AND NOT was_paid) AS upgrades,
           count(*) FILTER (was_paid AND NOT is_paid) AS downgrades
    FROM (SELECT *, lag(is_paid) OVER (PARTITION BY userid ORDER BY ts) AS was_paid FROM levels)
    GROUP BY period
    HAVING first_seen_paid + upgrades + downgrades > 0
),
month_ends AS (
    SELECT months.*, userid, arg_max(is_paid, ts) AS ends_paid
    FROM months
    JOIN levels ON levels.period <= months.period
    GROUP BY ALL
)
SELECT year(period)::INT AS year, month(period)::INT AS month, first_seen_paid, upgrades, downgrades,
       count(*) FILTER (ends_paid) AS paid_accounts
FROM month_ends
GROUP BY ALL
