-- Column names that a table has more than once.
SELECT logical_table_key, column_name, count(*) AS record_count,
    min(row_completeness_pct) AS min_completeness_pct,
    max(row_completeness_pct) AS max_completeness_pct
FROM scored_columns
WHERE column_name != ''
GROUP BY ALL
HAVING count(*) > 1
