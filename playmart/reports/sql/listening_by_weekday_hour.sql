SELECT (slot // 24 + 1)::INT AS weekday,
       (slot % 24)::INT AS hour,
       count(ts) AS plays,
       count(*) FILTER (level = 'free') AS free_plays,
       count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT userid) AS listeners,
       count(ts) / greatest(sum(count(ts)) OVER (), 1) AS share
FROM range(168) AS slots(slot)
LEFT JOIN {{plays}} ON slot = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY slot
