-- Each table's score and tier.
SELECT logical_table_key, table_name, schema_name, database_name, system_name,
    table_completeness_pct, maturity_tier
FROM table_scores
