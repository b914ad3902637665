-- Keys with the same set of at least three column names.
WITH layouts AS (
    SELECT logical_table_key, list_sort(list(DISTINCT column_name)) AS layout
    FROM silver_columns
    WHERE column_name != ''
    GROUP BY ALL
)
SELECT logical_table_key,
    min(logical_table_key) OVER (PARTITION BY layout) AS group_key,
    count(*) OVER (PARTITION BY layout) AS group_size,
    len(layout) AS name_count
FROM layouts
WHERE len(layout) >= 3
QUALIFY group_size > 1
