-- Edits that leave personal data unclassified.
SELECT update_id, changed_at, table_id, column_id, logical_table_key, column_name, data_steward
FROM accepted_edits
WHERE pii_non_compliant AND NOT is_deleted
