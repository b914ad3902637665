-- Figures per system after all edits.
SELECT system_name, count(*) AS total_columns,
    count(*) FILTER (pii_non_compliant) AS unlabeled_risk,
    ((2000 * count(data_steward) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10 AS owned_pct,
    ((2000 * count(certification_level) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10
        AS certified_pct
FROM edited_columns
GROUP BY system_name
