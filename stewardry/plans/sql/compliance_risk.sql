-- Tables with unlabeled PII, most first.
SELECT row_number() OVER (ORDER BY pii_non_compliant_count DESC,
        logical_table_key, system_name NULLS FIRST, database_name NULLS FIRST,
        schema_name NULLS FIRST, table_name NULLS FIRST) AS position,
    logical_table_key, pii_non_compliant_count, unowned_count, uncertified_count, total_columns,
    maturity_tier
FROM table_scores
WHERE pii_non_compliant_count > 0
