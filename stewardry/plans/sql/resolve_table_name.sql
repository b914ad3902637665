-- The keys behind the default table name.
SELECT logical_table_key, sum(total_columns)::BIGINT AS total_columns,
    count(*) OVER () AS candidate_count
FROM table_scores
WHERE table_name = 'transactions'
GROUP BY logical_table_key
