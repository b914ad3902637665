-- Figures per steward.
SELECT data_steward, count(*) AS column_count,
    count(DISTINCT logical_table_key) AS table_count,
    ((10000 * sum(filled) + 3 * count(*)) // (6 * count(*)))::DOUBLE / 100 AS avg_completeness_pct,
    count(*) FILTER (pii_non_compliant) AS pii_non_compliant_count,
    count(*) FILTER (uncertified) AS uncertified_count
FROM scored_columns
GROUP BY data_steward
