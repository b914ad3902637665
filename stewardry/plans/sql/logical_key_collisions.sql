-- Tables that share their key.
SELECT logical_table_key, table_name, schema_name, database_name, system_name, total_columns,
    count(*) OVER (PARTITION BY logical_table_key) AS variant_count
FROM table_scores
QUALIFY variant_count > 1
