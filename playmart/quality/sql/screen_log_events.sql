SELECT userid, sessionid, iteminsession, page, ts,
       concat_ws(',', if(ts IS NULL, 'ts', NULL), if(song IS NULL, 'song', NULL), if(userid IS NULL, 'userid', NULL),
                 if(firstname IS NULL, 'firstname', NULL), if(lastname IS NULL, 'lastname', NULL)) AS missing,
       CASE WHEN page IS DISTINCT FROM 'NextSong' THEN 'not_a_play'
            WHEN missing <> '' THEN 'incomplete'
            ELSE 'play' END AS verdict,
       epoch_seconds, utc_text, start_time
FROM {{derive_event_time}}
