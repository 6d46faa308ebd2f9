WITH stored AS {{current_users}},
received AS (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_batch),
merged AS (WITH activity_log AS (SELECT * FROM received) SELECT * FROM {{current_users}})
SELECT merged.*,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN (stored.first_name, stored.last_name, stored.gender, stored.level)
                 IS DISTINCT FROM (merged.first_name, merged.last_name, merged.gender, merged.level) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged
LEFT JOIN stored ON stored.user_id = merged.user_id
