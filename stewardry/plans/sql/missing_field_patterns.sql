-- Combinations of missing fields per system.
SELECT system_name, missing_fields, count(*) AS column_count,
    ((20000 * count(*) + sum(count(*)) OVER in_system) // (2 * sum(count(*)) OVER in_system))::DOUBLE
        / 100 AS system_pct
FROM scored_columns
GROUP BY system_name, missing_fields
WINDOW in_system AS (PARTITION BY system_name)
