-- Tables per tier.
SELECT *,
    ((2000 * table_count + sum(table_count) OVER ()) // (2 * sum(table_count) OVER ()))::DOUBLE / 10
        AS table_pct
FROM (
    SELECT maturity_tier, count(*) AS table_count
    FROM table_scores
    GROUP BY ALL
)
