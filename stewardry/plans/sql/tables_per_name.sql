-- Figures across the tables of each name.
SELECT table_name, count(*) AS table_count,
    sum(total_columns)::BIGINT AS total_columns,
    sum(pii_non_compliant_count)::BIGINT AS pii_non_compliant_count,
    ((sum(round(table_completeness_pct * 100)::BIGINT) + 5 * count(*))
        // nullif(10 * count(*), 0))::DOUBLE / 10 AS avg_completeness_pct
FROM table_scores
GROUP BY table_name
