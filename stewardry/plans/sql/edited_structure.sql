-- Each key's width against the commonest width, after all edits.
WITH widths AS (
    SELECT logical_table_key, count(DISTINCT column_id) AS column_count
    FROM edited_columns
    GROUP BY ALL
), voted AS (
    SELECT *, count(*) OVER (PARTITION BY column_count) AS votes FROM widths
)
SELECT logical_table_key, column_count,
    first_value(column_count) OVER (ORDER BY votes DESC, column_count DESC)
        AS standard_column_count,
    column_count = standard_column_count AS is_structurally_compliant
FROM voted
