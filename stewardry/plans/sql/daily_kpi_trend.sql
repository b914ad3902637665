-- The KPI row of the catalog as it stood at each nightly refresh.
WITH nights AS (
    SELECT *, timezone('America/New_York', refresh_date + TIME '02:00') AS instant
    FROM (
        SELECT DISTINCT timezone('UTC', changed_at)::DATE + unnest([0, 1]) AS refresh_date
        FROM accepted_edits
    )
), refreshes AS (
    SELECT refresh_date, instant, count(*) AS update_count
    FROM accepted_edits ASOF JOIN nights ON changed_at <= instant
    GROUP BY ALL
), tables AS (
    SELECT refresh_date,
        (10000 * sum(filled) + 3 * count(*)) // (6 * count(*)) AS hundredths,
        count(*) AS width,
        count(certification_level) AS certified,
        count(data_steward) AS owned,
        count(*) FILTER (pii_non_compliant) AS unlabeled
    FROM refreshes
    JOIN column_states ON coalesce(changed_at, '-infinity') <= instant
        AND instant < coalesce(valid_to, 'infinity')
    WHERE is_deleted IS NOT TRUE
    GROUP BY refresh_date, logical_table_key, table_name, schema_name, database_name, system_name
)
SELECT refresh_date, update_count,
    count(width) AS total_tables,
    coalesce(sum(width), 0)::BIGINT AS total_columns,
    ((sum(hundredths) + 5 * total_tables) // nullif(10 * total_tables, 0))::DOUBLE / 10
        AS completeness_pct,
    ((2000 * sum(certified) + sum(width)) // (2 * sum(width)))::DOUBLE / 10 AS certified_pct,
    ((2000 * sum(owned) + sum(width)) // (2 * sum(width)))::DOUBLE / 10 AS owned_pct,
    coalesce(sum(unlabeled), 0)::BIGINT AS unlabeled_risk
FROM refreshes LEFT JOIN tables USING (refresh_date)
GROUP BY refresh_date, update_count
