-- The KPIs at every level.
WITH named AS (
    SELECT * REPLACE (
        coalesce(system_name, 'unknown_system') AS system_name,
        coalesce(database_name, 'unknown_database') AS database_name,
        coalesce(schema_name, 'unknown_schema') AS schema_name)
    FROM table_scores
)
SELECT
    CASE grouping(system_name, database_name, schema_name)
        WHEN 0 THEN 'schema' WHEN 1 THEN 'database' WHEN 3 THEN 'system' ELSE 'catalog'
    END AS level,
    system_name, database_name, schema_name,
    count(*) AS total_tables,
    sum(total_columns)::BIGINT AS total_columns,
    ((sum(round(table_completeness_pct * 100)::BIGINT) + 5 * count(*))
        // nullif(10 * count(*), 0))::DOUBLE / 10 AS completeness_pct,
    ((2000 * sum(total_columns - uncertified_count) + sum(total_columns))
        // (2 * sum(total_columns)))::DOUBLE / 10 AS certified_pct,
    ((2000 * sum(total_columns - unowned_count) + sum(total_columns))
        // (2 * sum(total_columns)))::DOUBLE / 10 AS owned_pct,
    sum(pii_non_compliant_count)::BIGINT AS unlabeled_risk
FROM named
GROUP BY ROLLUP (system_name, database_name, schema_name)
HAVING count(*) > 0
