-- The commonest width and how many keys have it.
SELECT standard_column_count, count(*) AS table_count
FROM structural_compliance
WHERE is_structurally_compliant
GROUP BY ALL
