-- Tables in which every column has a steward.
SELECT count(*) AS total_tables,
    count(*) FILTER (unowned_count = 0) AS fully_owned_tables,
    count(*) FILTER (unowned_count > 0) AS tables_with_unowned,
    ((2000 * fully_owned_tables + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10
        AS fully_owned_pct
FROM table_scores
