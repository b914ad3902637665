-- Columns per score.
SELECT filled AS tier2_filled_count, row_completeness_pct, count(*) AS column_count
FROM scored_columns
GROUP BY ALL
