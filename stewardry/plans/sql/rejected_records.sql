-- Raw records without an id.
SELECT *,
    CASE
        WHEN column_id IS NULL AND table_id IS NULL THEN 'both_ids_null'
        WHEN column_id IS NULL THEN 'column_id_null'
        ELSE 'table_id_null'
    END AS reason
FROM raw_metadata
WHERE column_id IS NULL OR table_id IS NULL
