-- What each table holds after one refresh.
SELECT 'bronze' AS layer, 'raw_metadata' AS table_name, count(*) AS row_count,
    NULL::BIGINT AS column_total
FROM raw_metadata
UNION ALL SELECT 'bronze', 'ingestion_log', count(*) + 1, NULL FROM ingestion_log
UNION ALL SELECT 'silver', 'silver_metadata_columns', count(*), NULL FROM silver_columns
UNION ALL SELECT 'silver', 'silver_table_profile', count(*), coalesce(sum(column_count), 0)::BIGINT
FROM table_profile
UNION ALL SELECT 'gold', 'column_governance_detail', count(*), NULL FROM column_governance_detail
UNION ALL SELECT 'gold', 'table_governance_summary', count(*),
    coalesce(sum(total_columns), 0)::BIGINT
FROM table_governance_summary
UNION ALL SELECT 'gold', 'database_governance_summary', count(*),
    coalesce(sum(total_columns), 0)::BIGINT
FROM database_governance_summary
