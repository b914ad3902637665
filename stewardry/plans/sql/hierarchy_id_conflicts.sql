-- Ids with several names.
WITH objects (level, object_id, object_name) AS (
    SELECT 'system', system_id, system_name FROM silver_columns
    UNION ALL SELECT 'database', database_id, database_name FROM silver_columns
    UNION ALL SELECT 'schema', schema_id, schema_name FROM silver_columns
)
SELECT level, object_id, object_name, count(*) AS column_count,
    row_number() OVER (PARTITION BY level, object_id ORDER BY count(*) DESC, object_name) = 1
        AS is_preferred
FROM objects
WHERE object_id != '' AND object_name != ''
GROUP BY level, object_id, object_name
QUALIFY count(*) OVER (PARTITION BY level, object_id) > 1
