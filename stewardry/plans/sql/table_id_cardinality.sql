-- How many partners the ids of each kind have.
SELECT id_field, partner_count, count(*) AS id_count
FROM (
    SELECT 'table_id' AS id_field, count(DISTINCT column_id) AS partner_count
    FROM silver_columns GROUP BY table_id
    UNION ALL
    SELECT 'column_id', count(DISTINCT table_id) FROM silver_columns GROUP BY column_id
)
GROUP BY ALL
