-- The stream ends with the scores of the batch build.
SELECT * FROM table_scores
