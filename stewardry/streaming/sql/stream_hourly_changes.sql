-- Counts of the feed per UTC hour.
WITH updates AS (
    SELECT DISTINCT *, column_id IS NULL OR table_id IS NULL AS is_rejected FROM metadata_updates
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start,
    count(*) AS update_count,
    count(*) FILTER (is_rejected) AS rejected_count,
    count(*) FILTER (NOT is_rejected AND is_deleted) AS delete_count,
    count(*) FILTER (NOT is_rejected AND NOT is_deleted) AS upsert_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM updates
GROUP BY ALL
