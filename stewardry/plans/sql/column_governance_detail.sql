-- The Gold column table.
SELECT column_id, column_name, table_id,
    logical_table_key, table_name, schema_name, database_name, system_name,
    pii_flag, critical_data_element_flag, security_classification, data_steward,
    certification_level, row_completeness_pct, pii_non_compliant, unowned, uncertified
FROM scored_columns
