-- Missing rates against their baselines, in tenths of a percent.
WITH counts AS (
    SELECT field_name, expected,
        (SELECT count(*) FROM scored_columns) AS total_rows,
        (SELECT count(*) FROM scored_columns WHERE contains(missing_fields, field_name))
            AS missing_count
    FROM (VALUES ('column_desc', 98), ('table_desc', 394), ('data_steward', 266),
        ('security_classification', 233), ('term_subdomain', 321), ('certification_level', 185))
        AS baselines (field_name, expected)
), rates AS (
    SELECT *, (2000 * missing_count + total_rows) // nullif(2 * total_rows, 0) AS actual FROM counts
)
SELECT field_name, total_rows, missing_count,
    actual::DOUBLE / 10 AS missing_pct,
    expected::DOUBLE / 10 AS expected_pct,
    (actual - expected)::DOUBLE / 10 AS difference_pct
FROM rates
