"""Transform raw records into Silver: one clean record per column, and a profile of each table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.cleaning import clean_field, has_ids, logical_table_key
from stewardry.operators.grouping import get_min_per_key
from stewardry.operators.sieve import BloomFilter
from stewardry.operators.table_names import (
    AMBIGUOUS_NAMES_COLUMN,
    name_in_key,
    odd_names,
)
from stewardry.schema import (
    COLUMN_KEY,
    RECORD_FIELDS,
    REGISTRATION_KEY,
    TABLE_KEY,
    TABLE_NAMES,
)
from stewardry.sources.scratch import materialize

STRUCTURE_FIELDS = (
    "column_count",
    "standard_column_count",
    "is_structurally_compliant",
)


def get_registrations(raw: DataFrame) -> DataFrame:
    """Return the raw records that have both ids, with their registration key added."""
    # A non-nullable key keeps later joins from pushing null checks below the
    # deduplication, so that all uses of Silver in one query share one shuffle.
    key_cols = (F.coalesce(F.trim(field), F.lit("")) for field in COLUMN_KEY)
    return raw.filter(has_ids()).withColumns(dict(zip(REGISTRATION_KEY, key_cols)))


def build_duplicate_id_filter(raw: DataFrame) -> BloomFilter | None:
    """Build a Bloom filter of the columns registered more than once. Scans the ids eagerly."""
    return BloomFilter.of_repeats(get_registrations(raw), REGISTRATION_KEY)


def deduplicate_registrations(
    raw: DataFrame, duplicate_filter: BloomFilter | None = None
) -> DataFrame:
    """Keep the smallest raw record per column, compared field by field, regardless of row order."""
    records = get_registrations(raw)
    if duplicate_filter is None:
        return get_min_per_key(records, REGISTRATION_KEY, RECORD_FIELDS)
    deduplicated = get_min_per_key(
        duplicate_filter.caught(records), REGISTRATION_KEY, RECORD_FIELDS
    )
    return (
        duplicate_filter.passed(records)
        .select(*deduplicated.columns)
        .union(deduplicated)
    )


def get_registered_ids(raw: DataFrame) -> DataFrame:
    """Return an extract's Silver record ids, which do not depend on which duplicate is kept."""
    return get_registrations(raw).select(*REGISTRATION_KEY).distinct().toDF(*COLUMN_KEY)


@cache
def _clean_fields() -> tuple[Column, ...]:
    return tuple(
        (
            F.col(f"_{field}")
            if f"_{field}" in REGISTRATION_KEY
            else clean_field(field)
        ).alias(field)
        for field in RECORD_FIELDS
    )


def clean_registrations(
    registrations: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast the registration fields, and add the logical table key."""
    return registrations.select(*keep, *_clean_fields()).withColumn(
        TABLE_KEY, logical_table_key()
    )


def to_silver(raw: DataFrame, duplicate_filter: BloomFilter | None = None) -> DataFrame:
    """Deduplicate and clean an extract into Silver records, with one shuffle on the ids.

    Given a filter from `build_duplicate_id_filter`, records known to be unique skip the shuffle.
    """
    return clean_registrations(deduplicate_registrations(raw, duplicate_filter))


def find_records_missing_ids(raw: DataFrame) -> DataFrame:
    """Return the records that are missing an id, unchanged except for an added `reason`."""
    reason = (
        F.when(F.isnotnull("table_id"), "column_id_null")
        .when(F.isnotnull("column_id"), "table_id_null")
        .otherwise("both_ids_null")
    )
    return raw.filter(~has_ids()).withColumn("reason", reason)


def find_duplicate_registrations(raw: DataFrame) -> DataFrame:
    """Find columns registered more than once, with their record and distinct version counts."""
    # Hash each record to avoid shuffling the descriptions.
    record_hash = F.unhex(F.sha2(F.to_json(F.array(*RECORD_FIELDS)), 256))
    version_counts = (
        get_registrations(raw).groupBy(*REGISTRATION_KEY, record_hash).count()
    )
    return (
        version_counts.groupBy(*REGISTRATION_KEY)
        .agg(
            F.sum("count").alias("registration_count"),
            (F.sum("count") - 1).alias("removed_count"),
            F.count("*").alias("distinct_versions"),
        )
        .filter("removed_count > 0")
        .withColumnsRenamed(dict(zip(REGISTRATION_KEY, COLUMN_KEY)))
    )


def build_duplicate_column_filter(silver: DataFrame) -> BloomFilter | None:
    """Build a Bloom filter of column ids duplicated within a table key. Scans the ids eagerly."""
    return BloomFilter.of_repeats(silver, [TABLE_KEY, "column_id"])


def compute_table_widths(
    silver: DataFrame,
    duplicate_filter: BloomFilter | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Count distinct column ids per table key as `column_count`, and aggregate any `measures`.

    Given a filter from `build_duplicate_column_filter`, ids known to be unique are counted
    map-side.
    """
    # Count distinct ids separately. In a combined aggregate, every measure would be shuffled
    # once per column instead of once per table.
    id_count = F.count("column_id")
    distinct_id_count = F.count_distinct("column_id")
    by_table = silver.groupBy(TABLE_KEY)
    if duplicate_filter is None:
        widths = by_table.agg(distinct_id_count.alias("column_count"))
        return (
            by_table.agg(*measures).join(widths, TABLE_KEY, "right")
            if measures
            else widths
        )
    duplicate_counts = (
        duplicate_filter.caught(silver)
        .groupBy(TABLE_KEY)
        .agg((id_count - distinct_id_count).alias("_surplus"))
    )
    return (
        by_table.agg(*measures, id_count.alias("_ids"))
        .join(duplicate_counts, TABLE_KEY, "left")
        .withColumn("column_count", F.col("_ids") - F.zeroifnull("_surplus"))
        .drop("_ids", "_surplus")
    )


def compute_standard_width(widths: DataFrame) -> DataFrame:
    """Return the most common `column_count` (largest on ties): one row, or none for empty input."""
    return (
        widths.groupBy(F.col("column_count").alias("standard_column_count"))
        .agg(F.count("*").alias("table_count"))
        .orderBy(F.desc("table_count"), F.desc("standard_column_count"))
        .limit(1)
    )


def with_structural_check(
    tables: DataFrame, standard_width: Column | int | None = None
) -> DataFrame:
    """Compare each `column_count` with a standard width, which defaults to the most common one."""
    if standard_width is None:
        standard_width = (
            compute_standard_width(tables).select("standard_column_count").scalar()
        )
    return tables.withColumn(
        "standard_column_count", F.lit(standard_width).cast("bigint")
    ).withColumn(
        "is_structurally_compliant",
        F.col("column_count") == F.col("standard_column_count"),
    )


def compute_table_structure(
    silver: DataFrame, duplicate_filter: BloomFilter | None = None
) -> DataFrame:
    """Compare each table key's width with the catalog standard: the profile fields Gold needs."""
    return with_structural_check(compute_table_widths(silver, duplicate_filter))


def aggregate_domain() -> Column:
    """Return an aggregate for the business domain that a table's records are tagged with."""
    return F.max(F.when(F.col("tag_name") == "domain", F.col("tag_value"))).alias(
        "domain"
    )


def _aggregate_min(field: str) -> Column:
    """Return a min aggregate for a field, without shuffling names derivable from the table key."""
    if field not in TABLE_NAMES:
        return F.min(field)
    ambiguous_names = F.col(AMBIGUOUS_NAMES_COLUMN)
    return F.least(
        F.min(ambiguous_names[field]),
        F.when(F.bool_or(ambiguous_names.isNull()), name_in_key(field)),
    )


def profile_tables(
    silver: DataFrame, duplicate_filter: BloomFilter | None = None
) -> DataFrame:
    """Build the data quality profile for each table key.

    Where records disagree on an attribute, the minimum value is used to keep the profile
    deterministic. Given a filter from `build_duplicate_column_filter`, all metrics share one
    shuffle; it runs eagerly, and the standard width is computed from its result.
    """
    attributes = (
        "table_name",
        "table_desc",
        "schema_name",
        "database_name",
        "system_name",
    )
    attribute_aggs = {
        **{field: _aggregate_min(field) for field in (*attributes, "location")},
        "domain": aggregate_domain(),
        "certification_level": F.min("certification_level"),
        "total_record_count": F.max("total_record_count"),
        "invalid_record_count": F.max("invalid_record_count"),
    }
    coverage_aggs = {
        "columns_missing_desc": F.count_if(F.isnull("column_desc")),
        "pii_column_count": F.count_if("pii_flag"),
        "has_data_steward": F.count("data_steward") > 0,
        "has_table_desc": F.count("table_desc") > 0,
        "has_source_tag": F.count("tag_name") > 0,
        "has_security_classification": F.count("security_classification") > 0,
    }
    measures = [
        expr.alias(name) for name, expr in {**attribute_aggs, **coverage_aggs}.items()
    ]
    tables = compute_table_widths(
        silver.withColumn(AMBIGUOUS_NAMES_COLUMN, odd_names()),
        duplicate_filter,
        measures,
    )
    tables = tables.select(TABLE_KEY, *attribute_aggs, "column_count", *coverage_aggs)
    return with_structural_check(
        tables if duplicate_filter is None else materialize(tables)
    )
