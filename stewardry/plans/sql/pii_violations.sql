-- Columns with unclassified personal data.
SELECT table_id, column_id, logical_table_key, column_name, row_completeness_pct
FROM scored_columns
WHERE pii_non_compliant
