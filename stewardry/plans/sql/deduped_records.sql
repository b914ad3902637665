-- The raw record that wins for each column.
SELECT * FROM raw_metadata
WHERE column_id IS NOT NULL AND table_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY trim(table_id, ' '), trim(column_id, ' ')
    ORDER BY column_id NULLS FIRST, column_name NULLS FIRST, column_desc NULLS FIRST,
        term_name NULLS FIRST, term_description NULLS FIRST,
        security_classification NULLS FIRST, critical_data_element_flag NULLS FIRST,
        pii_flag NULLS FIRST, term_subdomain NULLS FIRST, data_steward NULLS FIRST,
        table_id NULLS FIRST, table_name NULLS FIRST, table_desc NULLS FIRST,
        table_owner_in_source NULLS FIRST, schema_id NULLS FIRST, schema_name NULLS FIRST,
        database_id NULLS FIRST, database_name NULLS FIRST, system_id NULLS FIRST,
        system_name NULLS FIRST, location NULLS FIRST, total_record_count NULLS FIRST,
        invalid_record_count NULLS FIRST, tag_name NULLS FIRST, tag_value NULLS FIRST,
        certification_level NULLS FIRST)
