-- Attributes on which a table's records disagree.
WITH votes AS (
    SELECT logical_table_key, field_name, value, count(*) AS n
    FROM (
        UNPIVOT (SELECT * FROM silver_columns)
        ON table_desc, table_owner_in_source, location, certification_level
        INTO NAME field_name VALUE value
    )
    WHERE value != ''
    GROUP BY ALL
)
SELECT logical_table_key, field_name, count(*) AS distinct_values,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count,
    (sum(n) - max(n))::BIGINT AS other_count
FROM votes
GROUP BY ALL
HAVING count(*) > 1
