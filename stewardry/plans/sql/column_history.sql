-- Every version of every column record.
SELECT table_id, column_id,
    row_number() OVER (PARTITION BY table_id, column_id ORDER BY step) AS version_no,
    update_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    logical_table_key, data_steward, security_classification, certification_level, pii_flag,
    row_completeness_pct
FROM column_states
WHERE is_deleted IS NOT TRUE
