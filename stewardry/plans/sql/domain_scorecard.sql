-- Figures per business domain.
SELECT domain, count(*) AS table_count,
    count(*) FILTER (maturity_tier = 'Low') AS low_tables,
    sum(total_columns)::BIGINT AS total_columns,
    sum(pii_non_compliant_count)::BIGINT AS pii_non_compliant_count,
    sum(unowned_count)::BIGINT AS unowned_count,
    ((sum(round(table_completeness_pct * 100)::BIGINT) + 5 * count(*))
        // nullif(10 * count(*), 0))::DOUBLE / 10 AS avg_completeness_pct
FROM table_scores JOIN table_profile USING (logical_table_key)
GROUP BY domain
