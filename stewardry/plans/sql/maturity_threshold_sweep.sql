-- Tier counts under twenty pairs of thresholds.
WITH pairs AS (
    SELECT high_min, unnest([40, 50, 60, 70]) AS medium_min
    FROM (SELECT unnest([75, 80, 85, 90, 95]) AS high_min)
), counts AS (
    SELECT *,
        (SELECT count(*) FROM table_scores) AS n,
        (SELECT count(*) FROM table_scores WHERE table_completeness_pct >= high_min) AS high_tables,
        (SELECT count(*) FROM table_scores WHERE table_completeness_pct < medium_min) AS low_tables
    FROM pairs
)
SELECT high_min, medium_min, high_tables, n - high_tables - low_tables AS medium_tables, low_tables,
    ((2000 * greatest(high_tables, medium_tables, low_tables) + n) // nullif(2 * n, 0))::DOUBLE / 10
        AS largest_tier_pct
FROM counts
