WITH stored AS {{dim_time}},
delivered AS (WITH activity_log AS (SELECT * FROM activity_batch) SELECT * FROM {{dim_time}})
SELECT DISTINCT *, false AS inserted FROM stored
UNION ALL
SELECT *, true AS inserted FROM (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
