-- Column records that differ before and after the edits.
WITH compared AS (
    SELECT table_id, column_id,
        a.logical_table_key AS key_before, b.logical_table_key AS key_after,
        a.row_completeness_pct AS completeness_before, b.row_completeness_pct AS completeness_after,
        concat_ws(',',
            if(a.column_name IS DISTINCT FROM b.column_name, 'column_name', NULL),
            if(a.column_desc IS DISTINCT FROM b.column_desc, 'column_desc', NULL),
            if(a.term_name IS DISTINCT FROM b.term_name, 'term_name', NULL),
            if(a.term_description IS DISTINCT FROM b.term_description, 'term_description', NULL),
            if(a.security_classification IS DISTINCT FROM b.security_classification,
                'security_classification', NULL),
            if(a.critical_data_element_flag IS DISTINCT FROM b.critical_data_element_flag,
                'critical_data_element_flag', NULL),
            if(a.pii_flag IS DISTINCT FROM b.pii_flag, 'pii_flag', NULL),
            if(a.term_subdomain IS DISTINCT FROM b.term_subdomain, 'term_subdomain', NULL),
            if(a.data_steward IS DISTINCT FROM b.data_steward, 'data_steward', NULL),
            if(a.table_name IS DISTINCT FROM b.table_name, 'table_name', NULL),
            if(a.table_desc IS DISTINCT FROM b.table_desc, 'table_desc', NULL),
            if(a.table_owner_in_source IS DISTINCT FROM b.table_owner_in_source,
                'table_owner_in_source', NULL),
            if(a.schema_id IS DISTINCT FROM b.schema_id, 'schema_id', NULL),
            if(a.schema_name IS DISTINCT FROM b.schema_name, 'schema_name', NULL),
            if(a.database_id IS DISTINCT FROM b.database_id, 'database_id', NULL),
            if(a.database_name IS DISTINCT FROM b.database_name, 'database_name', NULL),
            if(a.system_id IS DISTINCT FROM b.system_id, 'system_id', NULL),
            if(a.system_name IS DISTINCT FROM b.system_name, 'system_name', NULL),
            if(a.location IS DISTINCT FROM b.location, 'location', NULL),
            if(a.total_record_count IS DISTINCT FROM b.total_record_count,
                'total_record_count', NULL),
            if(a.invalid_record_count IS DISTINCT FROM b.invalid_record_count,
                'invalid_record_count', NULL),
            if(a.tag_name IS DISTINCT FROM b.tag_name, 'tag_name', NULL),
            if(a.tag_value IS DISTINCT FROM b.tag_value, 'tag_value', NULL),
            if(a.certification_level IS DISTINCT FROM b.certification_level,
                'certification_level', NULL)) AS differing
    FROM scored_columns AS a FULL JOIN edited_columns AS b USING (table_id, column_id)
)
SELECT table_id, column_id,
    CASE WHEN key_before IS NULL THEN 'added' WHEN key_after IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', differing, NULL) AS changed_fields,
    key_before, key_after, completeness_before, completeness_after
FROM compared
WHERE change_type != 'changed' OR differing != ''
