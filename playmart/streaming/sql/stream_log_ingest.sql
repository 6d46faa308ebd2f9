WITH activity_log AS {{read_log_json}}
SELECT start_time, year(start_time)::INT AS year, month(start_time)::INT AS month, ts,
       userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       sessionid AS session_id, artist, song, length, location, useragent AS user_agent
FROM {{plays}}
