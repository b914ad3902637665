-- The Gold table summary.
SELECT * FROM table_scores JOIN structural_compliance USING (logical_table_key)
