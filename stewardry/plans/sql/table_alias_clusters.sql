-- Each key with the smallest key that it can reach.
WITH RECURSIVE reach (logical_table_key, here) AS (
    SELECT logical_table_key, logical_table_key FROM silver_columns
    UNION
    SELECT logical_table_key, there FROM reach JOIN location_links USING (here)
), members AS (
    SELECT logical_table_key, min(here) AS cluster_key FROM reach GROUP BY ALL
)
SELECT logical_table_key, cluster_key,
    count(*) OVER (PARTITION BY cluster_key) AS cluster_size,
    (sum(count(*)) OVER (PARTITION BY cluster_key))::BIGINT AS cluster_columns
FROM members JOIN silver_columns USING (logical_table_key)
GROUP BY logical_table_key, cluster_key
