-- The first rows of the Gold database summary.
SELECT * FROM database_governance_summary
ORDER BY database_name, system_name NULLS FIRST, schema_name NULLS FIRST
LIMIT 20
