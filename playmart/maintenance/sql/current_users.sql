SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM {{plays}}
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC, level DESC NULLS LAST, lastname DESC, firstname DESC, gender DESC NULLS LAST
) = 1
