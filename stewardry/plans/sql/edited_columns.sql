-- The column records that remain after all edits.
SELECT * FROM column_states WHERE valid_to IS NULL AND is_deleted IS NOT TRUE
