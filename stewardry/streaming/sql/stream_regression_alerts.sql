-- Fields that an edit leaves empty although the extract had filled them.
WITH known AS (
    UNPIVOT (SELECT * FROM silver_columns)
    ON column_desc, table_desc, data_steward, security_classification, term_subdomain,
        certification_level
    INTO NAME field_name VALUE lost_value
)
SELECT update_id, field_name, changed_at, table_id, column_id, known.logical_table_key, lost_value
FROM accepted_edits JOIN known USING (table_id, column_id)
WHERE NOT is_deleted AND contains(missing_fields, field_name)
