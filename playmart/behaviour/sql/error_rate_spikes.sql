WITH days AS (
    SELECT epoch_ms(ts)::DATE AS utc_date,
           count(*) AS requests,
           count(*) FILTER (status >= 400) AS errors,
           count(DISTINCT userid) FILTER (status >= 400 AND userid <> '') AS accounts_hit
    FROM activity_log
    WHERE ts IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       errors / requests AS error_rate,
       sum(errors) OVER past / sum(requests) OVER past AS baseline_rate,
       coalesce(errors * sum(requests) OVER past > 3 * requests * sum(errors) OVER past, false) AS is_spike
FROM days
WINDOW past AS (ORDER BY utc_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
