-- All tables, least complete first.
SELECT row_number() OVER (ORDER BY table_completeness_pct,
        logical_table_key, system_name NULLS FIRST, database_name NULLS FIRST,
        schema_name NULLS FIRST, table_name NULLS FIRST) AS position,
    logical_table_key, table_name, schema_name, database_name, system_name,
    table_completeness_pct, maturity_tier, total_columns
FROM table_scores
