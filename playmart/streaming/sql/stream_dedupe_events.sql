SELECT * EXCLUDE (file_date) FROM activity_log
UNION
SELECT * EXCLUDE (file_date) FROM activity_batch
