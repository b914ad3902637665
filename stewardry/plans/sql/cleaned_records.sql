-- Every raw record and edit that has both ids, cleaned and scored; place ranks raw duplicates.
WITH records AS (
    SELECT *, row_number() OVER (
        PARTITION BY trim(table_id, ' '), trim(column_id, ' ')
        ORDER BY column_id NULLS FIRST, column_name NULLS FIRST, column_desc NULLS FIRST,
            term_name NULLS FIRST, term_description NULLS FIRST,
            security_classification NULLS FIRST, critical_data_element_flag NULLS FIRST,
            pii_flag NULLS FIRST, term_subdomain NULLS FIRST, data_steward NULLS FIRST,
            table_id NULLS FIRST, table_name NULLS FIRST, table_desc NULLS FIRST,
            table_owner_in_source NULLS FIRST, schema_id NULLS FIRST, schema_name NULLS FIRST,
            database_id NULLS FIRST, database_name NULLS FIRST, system_id NULLS FIRST,
            system_name NULLS FIRST, location NULLS FIRST, total_record_count NULLS FIRST,
            invalid_record_count NULLS FIRST, tag_name NULLS FIRST, tag_value NULLS FIRST,
            certification_level NULLS FIRST) AS place
    FROM raw_metadata
    UNION ALL BY NAME
    SELECT DISTINCT * FROM metadata_updates
), cleaned AS (
    SELECT place, update_id, changed_at, is_deleted,
        trim(column_id, ' ') AS column_id,
        trim(column_name, ' ') AS column_name,
        nullif(trim(column_desc, ' '), '') AS column_desc,
        nullif(trim(term_name, ' '), '') AS term_name,
        nullif(trim(term_description, ' '), '') AS term_description,
        nullif(array_to_string(list_transform(
            string_split(lower(trim(security_classification, ' ')), ' '),
            lambda word: upper(word[1]) || word[2:]), ' '), '') AS security_classification,
        CASE
            WHEN regexp_full_match(critical_data_element_flag, '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*') THEN true
            WHEN regexp_full_match(critical_data_element_flag, '(?i)[\s\v]*(f|false|n|no|0)[\s\v]*') THEN false
        END AS critical_data_element_flag,
        CASE
            WHEN regexp_full_match(pii_flag, '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*') THEN true
            WHEN regexp_full_match(pii_flag, '(?i)[\s\v]*(f|false|n|no|0)[\s\v]*') THEN false
        END AS pii_flag,
        nullif(trim(term_subdomain, ' '), '') AS term_subdomain,
        nullif(trim(data_steward, ' '), '') AS data_steward,
        trim(table_id, ' ') AS table_id,
        trim(table_name, ' ') AS table_name,
        nullif(trim(table_desc, ' '), '') AS table_desc,
        trim(table_owner_in_source, ' ') AS table_owner_in_source,
        trim(schema_id, ' ') AS schema_id,
        trim(schema_name, ' ') AS schema_name,
        trim(database_id, ' ') AS database_id,
        trim(database_name, ' ') AS database_name,
        trim(system_id, ' ') AS system_id,
        trim(system_name, ' ') AS system_name,
        nullif(trim(location, ' '), '') AS location,
        try_cast(regexp_extract(total_record_count, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)
            AS total_record_count,
        try_cast(regexp_extract(invalid_record_count, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)
            AS invalid_record_count,
        nullif(trim(tag_name, ' '), '') AS tag_name,
        nullif(trim(tag_value, ' '), '') AS tag_value,
        nullif(array_to_string(list_transform(
            string_split(lower(trim(certification_level, ' ')), ' '),
            lambda word: upper(word[1]) || word[2:]), ' '), '') AS certification_level
    FROM records
    WHERE column_id IS NOT NULL AND table_id IS NOT NULL
)
SELECT *,
    concat_ws('.', coalesce(system_name, 'unknown_system'),
        coalesce(database_name, 'unknown_database'), coalesce(schema_name, 'unknown_schema'),
        table_name) AS logical_table_key,
    list_count([column_desc, table_desc, data_steward, security_classification,
        term_subdomain, certification_level])::INTEGER AS filled,
    concat_ws(',',
        CASE WHEN column_desc IS NULL THEN 'column_desc' END,
        CASE WHEN table_desc IS NULL THEN 'table_desc' END,
        CASE WHEN data_steward IS NULL THEN 'data_steward' END,
        CASE WHEN security_classification IS NULL THEN 'security_classification' END,
        CASE WHEN term_subdomain IS NULL THEN 'term_subdomain' END,
        CASE WHEN certification_level IS NULL THEN 'certification_level' END) AS missing_fields,
    100 * filled::DOUBLE / 6 AS row_completeness_pct,
    pii_flag IS TRUE AND security_classification IS NULL AS pii_non_compliant,
    data_steward IS NULL AS unowned,
    certification_level IS NULL AS uncertified
FROM cleaned
