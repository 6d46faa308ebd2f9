WITH selected AS (SELECT * FROM log_lines WHERE starts_with(file_path, 'log_data/2018/11/'))
SELECT * FROM (WITH log_lines AS (SELECT * FROM selected) SELECT * FROM {{read_log_json}})
