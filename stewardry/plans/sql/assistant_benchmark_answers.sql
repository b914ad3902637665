-- The answers to the standard questions.
SELECT count(*) AS total_tables,
    (SELECT count(*) FROM scored_columns) AS total_columns,
    (SELECT * FROM avg_completeness) AS avg_completeness_pct,
    count(*) FILTER (maturity_tier = 'High') AS high_tables,
    count(*) FILTER (maturity_tier = 'Medium') AS medium_tables,
    count(*) FILTER (maturity_tier = 'Low') AS low_tables,
    (SELECT * FROM pii_non_compliant_count) AS pii_non_compliant_columns,
    (SELECT * FROM column_ownership_pct) AS pct_owned,
    (SELECT logical_table_key FROM largest_table) AS largest_table_key,
    (SELECT total_columns FROM largest_table) AS largest_table_columns,
    count(*) FILTER (table_name = 'transactions') AS named_tables
FROM table_scores
