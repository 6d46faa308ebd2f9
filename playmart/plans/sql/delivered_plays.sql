WITH activity_log AS (SELECT * FROM activity_batch)
SELECT * FROM {{plays}}
