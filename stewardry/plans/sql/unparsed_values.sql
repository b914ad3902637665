-- Flags and counts that are given but cannot be read.
WITH cells AS (
    UNPIVOT raw_metadata
    ON critical_data_element_flag, pii_flag, total_record_count, invalid_record_count
    INTO NAME field_name VALUE raw_value
)
SELECT field_name, raw_value, count(*) AS row_count
FROM cells
WHERE trim(raw_value, ' ') != '' AND CASE
    WHEN field_name LIKE '%flag'
    THEN NOT regexp_full_match(raw_value, '(?i)[\s\v]*(t|true|y|yes|1|f|false|n|no|0)[\s\v]*')
    ELSE try_cast(regexp_extract(raw_value, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) IS NULL
END
GROUP BY ALL
