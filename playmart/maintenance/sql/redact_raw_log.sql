-- Leftover files count too, so each path gets the ending that the other definitions look for.
WITH any_lines AS (SELECT * REPLACE (file_path || '.json' AS file_path) FROM log_lines),
events AS (
    WITH log_lines AS (SELECT * FROM any_lines)
    SELECT *, CASE WHEN list_contains(json_keys(record), 'userId') THEN userid
                   ELSE record ->> [key FOR key IN json_keys(record) IF lower(key) = 'userid'][1] END AS account
    FROM {{logged_events}}
),
marked AS (SELECT *, account <> '' AND bool_or(page = 'CloseAccount') OVER (PARTITION BY account) AS closed FROM events)
SELECT * EXCLUDE (record, account, closed) REPLACE (
    file_path[:-6] AS file_path,
    if(closed, left(userid, 0), userid) AS userid,
    if(closed, left(firstname, 0), firstname) AS firstname,
    if(closed, left(lastname, 0), lastname) AS lastname,
    if(closed, NULL, gender) AS gender,
    if(closed, NULL, location) AS location,
    if(closed, NULL, registration) AS registration,
    if(closed, NULL, sessionid) AS sessionid,
    if(closed, NULL, useragent) AS useragent
)
FROM marked
