SELECT DISTINCT * EXCLUDE (file_date) FROM activity_log
