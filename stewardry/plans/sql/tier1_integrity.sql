-- Null and blank structural fields in both layers.
WITH records AS (
    SELECT 'bronze' AS layer, column_id, column_name, table_id, table_name,
        schema_name, database_name, system_name
    FROM raw_metadata
    UNION ALL
    SELECT 'silver', column_id, column_name, table_id, table_name,
        schema_name, database_name, system_name
    FROM silver_columns
), cells AS (
    SELECT *, true AS is_cell FROM records
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE layer)))
), fields AS (
    SELECT layer, unnest(['column_id', 'column_name', 'table_id', 'table_name', 'schema_name',
        'database_name', 'system_name']) AS field_name
    FROM (VALUES ('bronze'), ('silver')) AS layers (layer)
)
SELECT layer, field_name,
    count(is_cell) AS total_rows,
    count(is_cell) FILTER (value IS NULL) AS null_count,
    count(is_cell) FILTER (trim(value, ' ') = '') AS blank_count,
    null_count + blank_count AS violation_count
FROM fields LEFT JOIN cells USING (layer, field_name)
GROUP BY layer, field_name
