-- Tables and columns without a database.
SELECT count(*) FILTER (database_name IS NULL) AS table_count,
    coalesce(sum(total_columns) FILTER (database_name IS NULL), 0)::BIGINT AS column_count,
    ((2000 * table_count + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10 AS table_pct,
    ((2000 * column_count + sum(total_columns)) // nullif(2 * sum(total_columns), 0))::DOUBLE / 10
        AS column_pct
FROM table_scores
