-- The Gold rollup per database and schema.
SELECT coalesce(database_name, 'unknown_database') AS database_name, system_name, schema_name,
    count(*) AS total_tables,
    sum(total_columns)::BIGINT AS total_columns,
    ((sum(round(table_completeness_pct * 100)::BIGINT) + 5 * count(*))
        // nullif(10 * count(*), 0))::DOUBLE / 10 AS avg_completeness_pct,
    sum(pii_non_compliant_count)::BIGINT AS total_pii_noncompliant,
    sum(unowned_count)::BIGINT AS total_unowned_columns,
    sum(uncertified_count)::BIGINT AS total_uncertified_columns,
    count(*) FILTER (maturity_tier = 'High') AS high_maturity_table_count,
    count(*) FILTER (maturity_tier = 'Medium') AS medium_maturity_table_count,
    count(*) FILTER (maturity_tier = 'Low') AS low_maturity_table_count,
    ((2000 * count_if(is_structurally_compliant) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10
        AS pct_structurally_compliant
FROM table_governance_summary
GROUP BY 1, 2, 3
