"""Column record fields, key definitions, and source table schemas."""

# The 26 fields of a catalog extract, in source order.
RECORD_FIELDS = (
    "column_id",
    "column_name",
    "column_desc",
    "term_name",
    "term_description",
    "security_classification",
    "critical_data_element_flag",
    "pii_flag",
    "term_subdomain",
    "data_steward",
    "table_id",
    "table_name",
    "table_desc",
    "table_owner_in_source",
    "schema_id",
    "schema_name",
    "database_id",
    "database_name",
    "system_id",
    "system_name",
    "location",
    "total_record_count",
    "invalid_record_count",
    "tag_name",
    "tag_value",
    "certification_level",
)

# The primary key of a column record.
COLUMN_KEY = ["table_id", "column_id"]

# The trimmed IDs used to deduplicate raw records.
REGISTRATION_KEY = ["_table_id", "_column_id"]

# The fully qualified name of a logical table: system.database.schema.table.
TABLE_KEY = "logical_table_key"

# The columns that uniquely identify a logical table. Names may contain dots or equal a placeholder,
# so the key alone can match several tables.
TABLE_NAMES = ["table_name", "schema_name", "database_name", "system_name"]
TABLE_IDENTITY = [TABLE_KEY, *TABLE_NAMES]

SILVER_FIELDS = (*RECORD_FIELDS, TABLE_KEY)

# The column that marks a row of a change set as a delete.
DELETED_COLUMN = "_deleted"

# The column that marks log entries written by streaming ingestion of uploads.
STREAMED_COLUMN = "_streamed"

# Bronze stores every field as a string: schema inference would coerce blanks and typos into values.
BRONZE_SCHEMA = ", ".join(f"{field} string" for field in RECORD_FIELDS)

SOURCE_SCHEMAS = {
    "raw_metadata": BRONZE_SCHEMA,
    "metadata_updates": (
        "update_id bigint, changed_at timestamp, received_at timestamp, is_deleted boolean, "
        + BRONZE_SCHEMA
    ),
    "landing_files": "source_file string, modified_at timestamp, content binary",
    "ingestion_log": "record_count bigint, ingested_at timestamp, source_file string",
    "table_lookups": "lookup_id bigint, asked_at timestamp, table_ref string",
    "rule_sets": (
        "rule_set_id bigint, rule_set_name string, scored_fields array<string>, "
        "high_min double, medium_min double"
    ),
    "questions": "question_id bigint, conversation_id bigint, turn int, question string",
    "question_terms": "phrase string, role string, meaning string",
}
