WITH labelled AS (
    SELECT *,
           if(contains(useragent, '('), useragent[strpos(useragent, '(') + 1:], '') AS rest,
           coalesce(nullif(trim(split_part(split_part(rest, ';', 1), ')', 1), ' '), ''), 'unknown') AS platform
    FROM {{plays}}
),
counts AS (
    SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, platform,
           count(*) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT userid) AS listeners
    FROM labelled
    GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY year, month) AS share FROM counts
