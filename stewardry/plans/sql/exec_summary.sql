-- The KPI row.
SELECT (SELECT count(*) FROM table_scores) AS total_tables,
    count(*) AS total_columns,
    (SELECT * FROM avg_completeness) AS completeness_pct,
    ((2000 * count(certification_level) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10
        AS certified_pct,
    ((2000 * count(data_steward) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10 AS owned_pct,
    count(*) FILTER (pii_non_compliant) AS unlabeled_risk
FROM scored_columns
