-- The table with most columns.
SELECT logical_table_key, total_columns
FROM table_scores
ORDER BY total_columns DESC, logical_table_key
LIMIT 1
