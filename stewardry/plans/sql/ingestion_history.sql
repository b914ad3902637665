-- The loads, newest first.
WITH loads AS (
    SELECT ingested_at, count(DISTINCT source_file) AS file_count,
        sum(record_count)::BIGINT AS record_count
    FROM (SELECT DISTINCT * FROM ingestion_log)
    GROUP BY ALL
)
SELECT ingested_at, row_number() OVER (ORDER BY ingested_at DESC) AS position,
    file_count, record_count,
    record_count - lag(record_count) OVER (ORDER BY ingested_at) AS record_change
FROM loads
