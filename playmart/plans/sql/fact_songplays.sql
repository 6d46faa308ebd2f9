SELECT row_number() OVER (
           ORDER BY start_time, userid, sessionid NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
                    level NULLS FIRST, location NULLS FIRST, useragent NULLS FIRST
       ) AS songplay_id,
       start_time,
       year(start_time)::INT AS year,
       month(start_time)::INT AS month,
       userid AS user_id,
       level,
       song_id,
       artist_id,
       sessionid AS session_id,
       location,
       useragent AS user_agent
FROM {{join_plays_catalog}}
