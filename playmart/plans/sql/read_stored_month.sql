SELECT * FROM {{fact_songplays}} WHERE year = 2018 AND month = 11
