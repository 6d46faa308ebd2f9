SELECT * FROM activity_log WHERE COLUMNS(['ts', 'song', 'userid', 'firstname', 'lastname']) IS NOT NULL
