-- The winning record of each column, with its score and flags.
SELECT * FROM cleaned_records WHERE place = 1
