-- All pairs of keys that share a real location.
WITH placements AS (
    SELECT DISTINCT logical_table_key, location
    FROM silver_columns
    WHERE location != '/lake/_unassigned'
)
SELECT DISTINCT a.logical_table_key AS here, b.logical_table_key AS there
FROM placements AS a JOIN placements AS b USING (location)
WHERE here != there
