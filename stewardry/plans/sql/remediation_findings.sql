-- One finding per column and broken rule.
SELECT table_id, column_id, 'pii_non_compliant' AS rule, logical_table_key, column_name,
    'Personal data without a security classification gets no access controls.' AS why,
    'add a security classification' AS fix
FROM scored_columns WHERE pii_non_compliant
UNION ALL
SELECT table_id, column_id, 'unowned' AS rule, logical_table_key, column_name,
    'Without a data steward, nobody answers for the column''s meaning and quality.' AS why,
    'assign a steward' AS fix
FROM scored_columns WHERE unowned
UNION ALL
SELECT table_id, column_id, 'uncertified' AS rule, logical_table_key, column_name,
    'Without a certification level, users cannot tell whether to trust the column.' AS why,
    'set a certification level' AS fix
FROM scored_columns WHERE uncertified
