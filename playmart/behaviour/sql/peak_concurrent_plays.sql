-- The count only rises when a play starts, so an hour peaks at one of its starts or at its beginning.
WITH runs AS (
    SELECT ts, ts + 1000 * ceil(length)::BIGINT AS end_ts, date_trunc('hour', epoch_ms(ts)) AS hour_utc
    FROM {{plays}}
    WHERE length BETWEEN 1 AND 86400
),
instants AS (SELECT DISTINCT hour_utc, unnest([ts, epoch_ms(hour_utc)]) AS instant FROM runs),
levels AS (
    SELECT instants.*, count(*) AS running
    FROM instants
    JOIN runs ON ts <= instant AND instant < end_ts
    GROUP BY ALL
)
SELECT hour_utc, starts, max(running) AS peak, first(instant ORDER BY running DESC, instant) AS peak_ts
FROM levels
JOIN (SELECT hour_utc, count(*) AS starts FROM runs GROUP BY hour_utc) USING (hour_utc)
GROUP BY ALL
