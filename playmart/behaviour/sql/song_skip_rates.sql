SELECT artist, song, count(*) AS judged, count(*) FILTER (skipped) AS skipped, avg(skipped::INT) AS skip_rate
FROM {{judged_plays}}
GROUP BY ALL
