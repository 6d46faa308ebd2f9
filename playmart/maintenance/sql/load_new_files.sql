WITH all_lines AS (SELECT *, if(file_path < 'log_data/2018/11/2018-11-16', 1, 2) AS run FROM log_lines),
song_catalog AS {{read_catalog_json}},
events AS (SELECT *, if(file_path < 'log_data/2018/11/2018-11-16', 1, 2) AS run FROM {{logged_events}}),
activity_log AS (SELECT * EXCLUDE (file_path, line_no, run) FROM events),
first_facts AS (WITH activity_log AS (SELECT * FROM events WHERE run = 1) SELECT * FROM {{fact_songplays}}),
later_facts AS (WITH activity_log AS (SELECT * FROM events WHERE run = 2) SELECT * FROM {{fact_songplays}})
SELECT * FROM {{activity_tables}} WHERE table_name <> 'songplays'
UNION ALL BY NAME
SELECT 'songplays' AS table_name, * FROM first_facts
UNION ALL BY NAME
SELECT 'songplays' AS table_name, * REPLACE (songplay_id + (SELECT count(*) FROM first_facts) AS songplay_id)
FROM later_facts
UNION ALL BY NAME
SELECT 'ledger' AS table_name, file_path, run, count(line_no) AS records
FROM (SELECT DISTINCT file_path, run FROM all_lines WHERE regexp_full_match(file_path, 'log_data(/[^/]+){3}\.json'))
LEFT JOIN events USING (file_path, run)
GROUP BY ALL
