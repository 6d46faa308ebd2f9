SELECT * FROM activity_log WHERE ts IS NOT NULL AND sessionid IS NOT NULL AND userid <> ''
