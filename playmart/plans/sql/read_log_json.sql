SELECT * EXCLUDE (file_path, line_no, record) FROM {{logged_events}}
