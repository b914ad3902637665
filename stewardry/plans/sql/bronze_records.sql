-- Bronze is the extract, unchanged.
SELECT * FROM raw_metadata
