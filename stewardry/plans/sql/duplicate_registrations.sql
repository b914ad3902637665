-- Columns with more than one raw record.
SELECT trim(table_id, ' ') AS table_id, trim(column_id, ' ') AS column_id,
    sum(copies)::BIGINT AS registration_count,
    sum(copies)::BIGINT - 1 AS removed_count,
    count(*) AS distinct_versions
FROM (SELECT *, count(*) AS copies FROM raw_metadata GROUP BY ALL)
WHERE table_id IS NOT NULL AND column_id IS NOT NULL
GROUP BY 1, 2
HAVING sum(copies) > 1
