-- All keys.
SELECT DISTINCT logical_table_key FROM table_scores
