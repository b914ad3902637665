-- The first rows of the Gold column table.
SELECT * FROM column_governance_detail ORDER BY table_id, column_id LIMIT 20
