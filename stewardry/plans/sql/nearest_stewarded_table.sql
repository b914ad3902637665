-- A search that spreads from all stewarded keys, one link at a time.
WITH RECURSIVE reached (here, hops, nearest_key) USING KEY (here) AS (
    SELECT logical_table_key, 0, logical_table_key FROM table_stewards
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_key)
    FROM reached JOIN location_links USING (here)
    WHERE there NOT IN (SELECT here FROM recurring.reached)
    GROUP BY there
)
SELECT keys.logical_table_key, hops, nearest_key, steward AS contact_steward
FROM table_selector AS keys
LEFT JOIN reached ON here = keys.logical_table_key
LEFT JOIN table_stewards AS contacts ON contacts.logical_table_key = nearest_key
WHERE hops IS DISTINCT FROM 0
