SELECT date_trunc('hour', epoch_ms(ts)) AS hour_utc, level, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM {{plays}}
WHERE file_date - epoch_ms(ts)::DATE <= 7
GROUP BY ALL
