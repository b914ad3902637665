-- The fewest values to fill, found by trying every number.
WITH tallies AS (
    SELECT logical_table_key, table_name, schema_name, database_name, system_name,
        sum(filled)::BIGINT AS given, 6 * count(*) AS slots
    FROM scored_columns
    GROUP BY ALL
), trials AS (
    SELECT *, (20000 * given + slots) // (2 * slots) AS score,
        unnest(generate_series(1, slots - given)) AS added
    FROM tallies
)
SELECT logical_table_key, table_name, schema_name, database_name, system_name,
    if(score < 5000, 'Low', 'Medium') AS maturity_tier,
    if(score < 5000, 'Medium', 'High') AS next_tier,
    slots - given AS missing_values,
    min(added) AS values_to_fill
FROM trials
WHERE score < 9000
    AND (20000 * (given + added) + slots) // (2 * slots) >= if(score < 5000, 5000, 9000)
GROUP BY ALL
