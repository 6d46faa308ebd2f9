SELECT userid AS user_id, level, location,
       min(ts) OVER (PARTITION BY userid) AS first_ts,
       ts AS last_ts,
       count(*) OVER (PARTITION BY userid) AS plays
FROM {{plays}}
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, level DESC NULLS LAST, location DESC NULLS LAST) = 1
