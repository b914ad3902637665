-- The usual name of the database id of each record without one.
WITH usual AS (
    SELECT database_id, database_name AS proposed_database_name, count(*) AS votes
    FROM silver_columns
    WHERE database_id != '' AND database_name NOT IN ('', 'unknown_database')
    GROUP BY database_id, database_name
    QUALIFY row_number() OVER (PARTITION BY database_id ORDER BY votes DESC, database_name) = 1
)
SELECT table_id, column_id, database_id, logical_table_key, proposed_database_name,
    coalesce(votes, 0) AS support_count,
    coalesce(system_name, 'unknown_system') || '.' || proposed_database_name || '.'
        || concat_ws('.', coalesce(schema_name, 'unknown_schema'), table_name) AS repaired_key
FROM silver_columns LEFT JOIN usual USING (database_id)
WHERE database_name IS NULL
