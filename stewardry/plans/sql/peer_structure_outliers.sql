-- Tables of another width than most of their namesakes.
WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_count) AS votes
    FROM table_governance_summary
    WHERE table_name != ''
)
SELECT logical_table_key, table_name, schema_name, database_name, system_name, column_count,
    count(*) OVER (PARTITION BY table_name) AS peer_count,
    first_value(column_count) OVER (PARTITION BY table_name ORDER BY votes DESC, column_count DESC)
        AS peer_standard,
    column_count - peer_standard AS column_difference
FROM voted
QUALIFY column_difference != 0
