-- The extract with each account in the place of its token, which depends on a secret.
WITH facts AS (
    SELECT *, nullif(user_id, '') AS account, trim(regexp_extract(location, ',([^,]*)$', 1), ' ') AS region
    FROM {{fact_songplays}}
),
in_towns AS (
    SELECT *, coalesce(location <> '' AND count(DISTINCT account) OVER (PARTITION BY location) >= 5, false) AS is_town
    FROM facts
),
in_regions AS (
    SELECT *, region <> '' AND count(DISTINCT account) OVER (PARTITION BY is_town, region) >= 5 AS is_region
    FROM in_towns
)
SELECT account, start_time::DATE AS play_date, level, song_id, artist_id,
       CASE WHEN is_town THEN location WHEN is_region THEN region END AS place,
       CASE WHEN is_town THEN 'town' WHEN is_region THEN 'region' ELSE 'hidden' END AS place_kind
FROM in_regions
