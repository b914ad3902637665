-- The unweighted mean of the table scores, rounded half up.
SELECT ((sum(round(table_completeness_pct * 100)::BIGINT) + 5 * count(*))
        // nullif(10 * count(*), 0))::DOUBLE / 10 AS avg_completeness_pct
FROM table_scores
