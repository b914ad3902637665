-- The table summary that a full rebuild gives after all edits.
SELECT * FROM edited_table_scores JOIN edited_structure USING (logical_table_key)
