"""Expressions that clean and parse the text fields of raw records."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.rules import PLACEHOLDERS

# Accepted boolean strings, in lowercase.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def optional_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null. Tabs are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def vocabulary_term(text: Column | str) -> Column:
    """Normalize optional text to title case, so that `INTERNAL` and `internal` compare equal."""
    return F.initcap(optional_text(text))


def flag(text: Column | str) -> Column:
    """Parse an accepted boolean string, returning null for any other value."""
    normalized = F.lower(F.btrim(text, F.lit(_ASCII_WHITE_SPACE)))
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def whole_number(text: Column | str) -> Column:
    """Parse optionally signed digits as a bigint. Other values, like `12.0` or `1e3`, become null."""
    digits = F.btrim(text, F.lit(_ASCII_WHITE_SPACE))
    return F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))


# Fields that are cast from string to another type in Silver.
TYPED_FIELDS = {
    "critical_data_element_flag": flag,
    "pii_flag": flag,
    "total_record_count": whole_number,
    "invalid_record_count": whole_number,
}

# Fields in which blanks become null. The other fields are ids and names, which stay blank.
_OPTIONAL_FIELDS = {
    "column_desc": optional_text,
    "term_name": optional_text,
    "term_description": optional_text,
    "security_classification": vocabulary_term,
    "term_subdomain": optional_text,
    "data_steward": optional_text,
    "table_desc": optional_text,
    "location": optional_text,
    "tag_name": optional_text,
    "tag_value": optional_text,
    "certification_level": vocabulary_term,
    **TYPED_FIELDS,
}


def clean_field(field: str) -> Column:
    """Return the cleaned Silver value of the named raw field."""
    return _OPTIONAL_FIELDS.get(field, F.trim)(field)


def or_placeholder(field: str) -> Column:
    """Replace nulls in the field with its placeholder."""
    return F.coalesce(field, F.lit(PLACEHOLDERS[field]))


@cache
def logical_table_key() -> Column:
    """Build `system.database.schema.table` from cleaned names, omitting a null table name."""
    qualifiers = map(or_placeholder, ("system_name", "database_name", "schema_name"))
    return F.concat_ws(".", *qualifiers, "table_name")


def is_given(field: str) -> Column:
    """Return a filter for rows whose cleaned field is neither null nor empty."""
    return F.col(field) != ""


def has_ids() -> Column:
    """Check that `column_id` and `table_id` are both non-null. Blank ids count as present."""
    return F.isnotnull("column_id") & F.isnotnull("table_id")
