WITH listens AS (SELECT DISTINCT userid, sessionid, ts, artist, song, length FROM {{plays}})
SELECT own.*, min(later.ts - own.ts) < 500 * any_value(own.length) AS skipped
FROM listens AS own
JOIN listens AS later ON later.userid = own.userid AND later.sessionid = own.sessionid AND later.ts > own.ts
WHERE own.length BETWEEN 1 AND 86400
GROUP BY ALL
