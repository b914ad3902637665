-- The share of columns with a steward.
SELECT ((20000 * count(data_steward) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 100
    AS pct_owned
FROM scored_columns
