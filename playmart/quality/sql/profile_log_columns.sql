-- Adding zero turns -0.0 into 0.0, so that equal numbers have equal text.
WITH by_value AS (SELECT * REPLACE (length + 0.0 AS length, registration + 0.0 AS registration) FROM activity_log),
as_text AS (
    SELECT date_trunc('month', file_date)::DATE AS delivery_month, COLUMNS(* EXCLUDE file_date)::TEXT FROM by_value
),
cells AS (
    SELECT *, count(cell) OVER (PARTITION BY delivery_month, column_name, cell) AS times
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE delivery_month)))
)
SELECT delivery_month,
       column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count,
       max(times) AS top_count
FROM cells
GROUP BY ALL
