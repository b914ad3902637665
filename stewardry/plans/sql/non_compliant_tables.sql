-- Tables that break any rule.
SELECT logical_table_key, table_name, schema_name, database_name, system_name,
    total_columns, pii_non_compliant_count, unowned_count, uncertified_count,
    (sign(pii_non_compliant_count) + sign(unowned_count) + sign(uncertified_count))::INTEGER
        AS rules_broken
FROM table_scores
WHERE rules_broken > 0
