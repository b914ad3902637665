-- A steward for each unowned column.
WITH schema_stewards AS (
    SELECT system_name, database_name, schema_name, data_steward AS steward, count(*) AS votes
    FROM silver_columns
    WHERE data_steward IS NOT NULL AND '' NOT IN (system_name, database_name, schema_name)
    GROUP BY system_name, database_name, schema_name, data_steward
    QUALIFY 1 = row_number() OVER (
        PARTITION BY system_name, database_name, schema_name ORDER BY votes DESC, data_steward)
)
SELECT table_id, column_id, logical_table_key,
    coalesce(t.steward, s.steward) AS suggested_steward,
    CASE WHEN t.votes > 0 THEN 'table' WHEN s.votes > 0 THEN 'schema' ELSE 'none' END AS basis,
    coalesce(t.votes, s.votes, 0) AS support_count
FROM silver_columns
LEFT JOIN table_stewards AS t USING (logical_table_key)
LEFT JOIN schema_stewards AS s USING (system_name, database_name, schema_name)
WHERE data_steward IS NULL
