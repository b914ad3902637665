-- The first rows of the Gold table summary.
SELECT * FROM table_governance_summary
ORDER BY logical_table_key, system_name NULLS FIRST, database_name NULLS FIRST,
    schema_name NULLS FIRST, table_name NULLS FIRST
LIMIT 20
