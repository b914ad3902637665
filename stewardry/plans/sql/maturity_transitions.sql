-- Tables per pair of tiers before and after the edits.
SELECT coalesce(a.maturity_tier, 'Absent') AS tier_before,
    coalesce(b.maturity_tier, 'Absent') AS tier_after,
    count(*) AS table_count,
    count(*) FILTER (b.table_completeness_pct > a.table_completeness_pct) AS improved_count,
    count(*) FILTER (b.table_completeness_pct < a.table_completeness_pct) AS worsened_count
FROM table_scores AS a
FULL JOIN edited_table_scores AS b ON a.logical_table_key = b.logical_table_key
    AND a.table_name IS NOT DISTINCT FROM b.table_name
    AND a.schema_name IS NOT DISTINCT FROM b.schema_name
    AND a.database_name IS NOT DISTINCT FROM b.database_name
    AND a.system_name IS NOT DISTINCT FROM b.system_name
GROUP BY ALL
