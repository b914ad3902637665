-- Each lookup, matched by key or else by name.
WITH asked AS (
    SELECT lookup_id, nullif(trim(table_ref, ' '), '') AS typed FROM table_lookups
), by_key AS (
    SELECT 'key' AS match_type, * FROM asked JOIN table_scores ON typed = logical_table_key
), matches AS (
    SELECT * FROM by_key
    UNION ALL
    SELECT 'name', * FROM asked JOIN table_scores ON typed = table_name
    WHERE lookup_id NOT IN (SELECT lookup_id FROM by_key)
)
SELECT lookup_id,
    coalesce(min(match_type), 'none') AS match_type,
    count(DISTINCT logical_table_key) AS candidate_count,
    CASE WHEN candidate_count = 1 THEN min(logical_table_key) END AS resolved_key,
    coalesce(sum(total_columns), 0)::BIGINT AS total_columns,
    coalesce(sum(pii_non_compliant_count), 0)::BIGINT AS pii_non_compliant_count,
    coalesce(sum(unowned_count), 0)::BIGINT AS unowned_count
FROM asked LEFT JOIN matches USING (lookup_id)
GROUP BY lookup_id
