-- Score, violations and tier of each logical table after all edits.
SELECT logical_table_key, table_name, schema_name, database_name, system_name,
    ((10000 * sum(filled) + 3 * count(*)) // (6 * count(*)))::DOUBLE / 100 AS table_completeness_pct,
    count(*) AS total_columns,
    count(*) FILTER (pii_non_compliant) AS pii_non_compliant_count,
    count(*) FILTER (unowned) AS unowned_count,
    count(*) FILTER (uncertified) AS uncertified_count,
    CASE
        WHEN table_completeness_pct >= 90 THEN 'High'
        WHEN table_completeness_pct >= 50 THEN 'Medium'
        ELSE 'Low'
    END AS maturity_tier
FROM edited_columns
GROUP BY logical_table_key, table_name, schema_name, database_name, system_name
