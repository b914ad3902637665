-- The stream ends where the batch merge does.
SELECT * FROM silver_merge_updates
