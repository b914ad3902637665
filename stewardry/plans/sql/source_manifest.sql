-- The uploads, with the original of each repeated one.
SELECT source_file,
    CASE
        WHEN lower(source_file) LIKE '%.xlsx' THEN 'xlsx'
        WHEN lower(source_file) LIKE '%.csv' THEN 'csv'
        WHEN lower(source_file) LIKE '%.jsonl' THEN 'jsonl'
        ELSE 'other'
    END AS file_format,
    octet_length(content) AS size_bytes,
    modified_at,
    nullif(first_value(source_file) OVER (PARTITION BY content ORDER BY modified_at, source_file),
        source_file) AS copy_of
FROM landing_files
