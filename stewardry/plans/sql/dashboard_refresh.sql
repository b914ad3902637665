-- Size and check total of each dashboard dataset.
SELECT 'exec_summary' AS dataset, count(*) AS row_count, sum(total_columns)::BIGINT AS check_total
FROM exec_summary
UNION ALL SELECT 'maturity_distribution', count(*), coalesce(sum(table_count), 0)::BIGINT
FROM maturity_distribution
UNION ALL SELECT 'completeness_by_table', count(*), coalesce(sum(total_columns), 0)::BIGINT
FROM completeness_by_table
UNION ALL SELECT 'compliance_risk', count(*), coalesce(sum(pii_non_compliant_count), 0)::BIGINT
FROM compliance_risk
UNION ALL SELECT 'column_drilldown', count(*), count(*) FILTER (unowned) FROM column_drilldown
UNION ALL SELECT 'table_selector', count(*), count(DISTINCT logical_table_key) FROM table_selector
