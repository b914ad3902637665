-- Each column's filled fields and score.
SELECT table_id, column_id, logical_table_key, filled AS tier2_filled_count, row_completeness_pct
FROM scored_columns
