-- The size of the catalog at logical grain.
SELECT count(*) AS table_count,
    coalesce(sum(total_columns), 0)::BIGINT AS column_count,
    ((20 * sum(total_columns) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10 AS avg_columns,
    min(total_columns) AS min_columns,
    max(total_columns) AS max_columns,
    count(DISTINCT table_name) AS distinct_table_names
FROM table_scores
