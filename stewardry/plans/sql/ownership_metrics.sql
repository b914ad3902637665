-- Both ownership measures.
SELECT (SELECT count(*) FROM scored_columns) AS total_columns,
    (SELECT count(data_steward) FROM scored_columns) AS owned_columns,
    (SELECT * FROM column_ownership_pct) AS column_owned_pct,
    *
FROM table_full_ownership
