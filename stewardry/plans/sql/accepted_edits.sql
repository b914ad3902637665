-- The distinct edits that have both ids.
SELECT * FROM cleaned_records WHERE update_id IS NOT NULL
