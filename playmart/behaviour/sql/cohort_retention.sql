WITH weeks AS (SELECT userid, date_trunc('week', start_time)::DATE AS week FROM {{plays}}),
members AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY userid
)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INT AS weeks_since,
       cohort_size,
       count(DISTINCT userid) AS active,
       count(DISTINCT userid) / cohort_size AS retention
FROM weeks
JOIN members USING (userid)
GROUP BY cohort_week, weeks_since, cohort_size
