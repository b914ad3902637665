-- The rules on raw text and on cleaned records.
WITH records AS (
    SELECT 'silver' AS layer, filled, pii_non_compliant, unowned, uncertified FROM scored_columns
    UNION ALL
    SELECT 'bronze',
        list_count([column_desc, table_desc, data_steward, security_classification,
            term_subdomain, certification_level]),
        regexp_full_match(pii_flag, '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*')
            AND security_classification IS NULL,
        data_steward IS NULL,
        certification_level IS NULL
    FROM raw_metadata
)
SELECT layer, count(filled) AS total_rows,
    ((10000 * sum(filled) + 3 * total_rows) // nullif(6 * total_rows, 0))::DOUBLE / 100
        AS avg_completeness_pct,
    count(*) FILTER (pii_non_compliant) AS pii_non_compliant_count,
    count(*) FILTER (unowned) AS unowned_count,
    count(*) FILTER (uncertified) AS uncertified_count
FROM (VALUES ('bronze'), ('silver')) AS layers (layer) LEFT JOIN records USING (layer)
GROUP BY layer
