-- The steward on most of each key's records.
SELECT logical_table_key, data_steward AS steward, count(*) AS votes
FROM silver_columns
WHERE data_steward IS NOT NULL
GROUP BY logical_table_key, data_steward
QUALIFY row_number() OVER (PARTITION BY logical_table_key ORDER BY votes DESC, data_steward) = 1
