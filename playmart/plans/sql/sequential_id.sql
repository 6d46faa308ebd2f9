SELECT row_number() OVER (ORDER BY start_time, userid, sessionid NULLS FIRST) AS play_number,
       start_time,
       userid AS user_id,
       sessionid AS session_id
FROM {{plays}}
