-- The share of invalid records that each table reports.
SELECT logical_table_key, total_record_count, invalid_record_count,
    CASE
        WHEN total_record_count IS NULL OR invalid_record_count IS NULL THEN 'unknown'
        WHEN total_record_count < 0 OR invalid_record_count < 0
            OR invalid_record_count > total_record_count THEN 'inconsistent'
        WHEN total_record_count = 0 THEN 'empty'
        ELSE 'measured'
    END AS status,
    CASE WHEN status = 'measured' THEN 100 * invalid_record_count::DOUBLE / total_record_count END
        AS invalid_pct
FROM table_profile
