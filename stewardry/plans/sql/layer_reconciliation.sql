-- The newest logged load against Bronze and Silver.
WITH counts AS (
    SELECT
        (SELECT record_count FROM ingestion_history WHERE position = 1) AS logged_count,
        count(*) AS bronze_count,
        count(*) FILTER (column_id IS NULL OR table_id IS NULL) AS null_id_count,
        (SELECT count(*) FROM cleaned_records WHERE place > 1) AS duplicate_count,
        (SELECT count(*) FROM silver_columns) AS silver_count
    FROM raw_metadata
)
SELECT *,
    logged_count - silver_count AS dropped_count,
    bronze_count - logged_count AS unlogged_count,
    logged_count = silver_count AS counts_match
FROM counts
