-- Size, completeness and maturity mix at both grains.
WITH tables AS (
    SELECT 'table_id' AS grain, * FROM table_governance_by_table_id
    UNION ALL BY NAME
    SELECT 'logical' AS grain, * FROM table_scores
), sums AS (
    SELECT grain, count(total_columns) AS n,
        coalesce(sum(total_columns), 0)::BIGINT AS column_count,
        sum(round(table_completeness_pct * 100)::BIGINT) AS hundredths,
        count(*) FILTER (maturity_tier = 'High') AS high,
        count(*) FILTER (maturity_tier = 'Medium') AS medium,
        count(*) FILTER (maturity_tier = 'Low') AS low
    FROM (VALUES ('table_id'), ('logical')) AS grains (grain) LEFT JOIN tables USING (grain)
    GROUP BY grain
)
SELECT grain, n AS table_count, column_count,
    ((hundredths + 5 * n) // nullif(10 * n, 0))::DOUBLE / 10 AS avg_completeness_pct,
    ((2000 * high + n) // nullif(2 * n, 0))::DOUBLE / 10 AS high_pct,
    ((2000 * medium + n) // nullif(2 * n, 0))::DOUBLE / 10 AS medium_pct,
    ((2000 * low + n) // nullif(2 * n, 0))::DOUBLE / 10 AS low_pct
FROM sums
