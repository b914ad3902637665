-- The columns of the largest table.
SELECT * FROM column_governance_detail
WHERE logical_table_key IN (SELECT logical_table_key FROM largest_table)
