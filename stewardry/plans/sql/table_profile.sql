-- Each key's quality profile; the smallest value stands for an attribute.
SELECT logical_table_key,
    min(table_name) AS table_name,
    min(table_desc) AS table_desc,
    min(schema_name) AS schema_name,
    min(database_name) AS database_name,
    min(system_name) AS system_name,
    min(location) AS location,
    max(tag_value) FILTER (tag_name = 'domain') AS domain,
    min(certification_level) AS certification_level,
    max(total_record_count) AS total_record_count,
    max(invalid_record_count) AS invalid_record_count,
    column_count,
    count(*) FILTER (column_desc IS NULL) AS columns_missing_desc,
    count(*) FILTER (pii_flag) AS pii_column_count,
    bool_or(data_steward IS NOT NULL) AS has_data_steward,
    bool_or(table_desc IS NOT NULL) AS has_table_desc,
    bool_or(tag_name IS NOT NULL) AS has_source_tag,
    bool_or(security_classification IS NOT NULL) AS has_security_classification,
    standard_column_count,
    is_structurally_compliant
FROM scored_columns JOIN structural_compliance USING (logical_table_key)
GROUP BY ALL
