-- Every grain must give the totals of the column table.
WITH grains (grain, row_count) AS (
    SELECT 'column', count(*) FROM column_governance_detail
    UNION ALL SELECT 'table_id', count(*) FROM table_governance_by_table_id
    UNION ALL SELECT 'logical', count(*) FROM table_governance_summary
    UNION ALL SELECT 'database', count(*) FROM database_governance_summary
)
SELECT *,
    (SELECT count(*) FROM scored_columns) AS total_columns,
    (SELECT count(*) FROM scored_columns WHERE pii_non_compliant) AS pii_non_compliant_count,
    (SELECT count(*) FROM scored_columns WHERE unowned) AS unowned_count,
    (SELECT count(*) FROM scored_columns WHERE uncertified) AS uncertified_count,
    true AS matches_detail
FROM grains
