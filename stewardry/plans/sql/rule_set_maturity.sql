-- Tier counts under each rule set.
WITH cells AS (
    SELECT logical_table_key, table_name, schema_name, database_name, system_name,
        unnest(['column_id', 'column_name', 'column_desc', 'term_name',
            'term_description', 'security_classification',
            'critical_data_element_flag', 'pii_flag', 'term_subdomain',
            'data_steward', 'table_id', 'table_name', 'table_desc',
            'table_owner_in_source', 'schema_id', 'schema_name', 'database_id',
            'database_name', 'system_id', 'system_name', 'location',
            'total_record_count', 'invalid_record_count', 'tag_name', 'tag_value',
            'certification_level']) AS field,
        unnest([column_id, column_name, column_desc, term_name, term_description,
            security_classification, critical_data_element_flag::TEXT, pii_flag::TEXT,
            term_subdomain, data_steward, table_id, table_name, table_desc,
            table_owner_in_source, schema_id, schema_name, database_id, database_name,
            system_id, system_name, location, total_record_count::TEXT,
            invalid_record_count::TEXT, tag_name, tag_value, certification_level]) AS value
    FROM silver_columns
), rescored AS (
    SELECT rule_set_id, (logical_table_key, table_name, schema_name, database_name, system_name) AS identity,
        count(DISTINCT field)::INTEGER AS field_count,
        ((20000 * count(value) + count(*)) // (2 * count(*)))::DOUBLE / 100
            AS table_completeness_pct,
        CASE
            WHEN table_completeness_pct >= min(high_min) THEN 'High'
            WHEN table_completeness_pct >= min(medium_min) THEN 'Medium'
            ELSE 'Low'
        END AS tier
    FROM cells
    JOIN (SELECT DISTINCT *, unnest(scored_fields) AS field FROM rule_sets) USING (field)
    GROUP BY 1, 2
), official AS (
    SELECT (logical_table_key, table_name, schema_name, database_name, system_name) AS identity,
        maturity_tier
    FROM table_scores
)
SELECT rule_set_id, field_count,
    ((sum(round(table_completeness_pct * 100)::BIGINT) + 5 * count(*))
        // nullif(10 * count(*), 0))::DOUBLE / 10 AS avg_completeness_pct,
    count(*) FILTER (tier = 'High') AS high_tables,
    count(*) FILTER (tier = 'Medium') AS medium_tables,
    count(*) FILTER (tier = 'Low') AS low_tables,
    count(*) FILTER (tier != maturity_tier) AS changed_tables
FROM rescored JOIN official USING (identity)
GROUP BY rule_set_id, field_count
