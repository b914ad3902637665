-- Critical columns with gaps, beside their table's tier.
SELECT table_id, column_id, c.logical_table_key, column_name, missing_fields, pii_non_compliant,
    maturity_tier
FROM scored_columns AS c
JOIN table_scores AS t ON c.logical_table_key = t.logical_table_key
    AND c.table_name IS NOT DISTINCT FROM t.table_name
    AND c.schema_name IS NOT DISTINCT FROM t.schema_name
    AND c.database_name IS NOT DISTINCT FROM t.database_name
    AND c.system_name IS NOT DISTINCT FROM t.system_name
WHERE critical_data_element_flag AND filled < 6
