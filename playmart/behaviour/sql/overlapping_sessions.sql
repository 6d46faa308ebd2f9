WITH spans AS (
    SELECT userid AS user_id, sessionid AS session_id,
           min(ts) AS first_ts, max(ts) AS last_ts, min(location) AS location
    FROM {{session_events}}
    GROUP BY ALL
)
SELECT own.*, count(*) AS overlap_count, count(*) FILTER (own.location <> other.location) AS elsewhere_count
FROM spans AS own
JOIN spans AS other
  ON own.user_id = other.user_id AND own.session_id <> other.session_id
 AND own.first_ts <= other.last_ts AND other.first_ts <= own.last_ts
GROUP BY ALL
