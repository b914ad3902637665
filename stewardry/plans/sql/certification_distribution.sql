-- Columns per certification level.
SELECT *,
    ((2000 * column_count + sum(column_count) OVER ()) // (2 * sum(column_count) OVER ()))::DOUBLE / 10
        AS column_pct
FROM (
    SELECT coalesce(certification_level, 'Uncertified') AS certification_label, count(*) AS column_count
    FROM silver_columns
    GROUP BY ALL
)
