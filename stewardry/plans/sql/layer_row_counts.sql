-- Raw records, columns and tables.
SELECT 'raw_metadata' AS table_name, count(*) AS row_count FROM raw_metadata
UNION ALL SELECT 'silver_metadata_columns', count(*) FROM silver_columns
UNION ALL SELECT 'table_governance_summary', count(*) FROM table_scores
