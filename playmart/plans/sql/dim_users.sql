SELECT DISTINCT * FROM {{project_rename}}
