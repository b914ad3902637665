-- Each state of each column, from its Silver record through its edits.
SELECT *, row_number() OVER life AS step, lead(changed_at) OVER life AS valid_to
FROM cleaned_records
WHERE place = 1 OR update_id IS NOT NULL
WINDOW life AS (PARTITION BY table_id, column_id ORDER BY changed_at NULLS FIRST, update_id)
