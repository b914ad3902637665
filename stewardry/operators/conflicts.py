"""Detect conflicting catalog metadata, duplicate table layouts and outliers among peer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import max_by_weight, sum_columns
from stewardry.functions.cleaning import is_given
from stewardry.operators.skew import join_lookup
from stewardry.schema import TABLE_IDENTITY, TABLE_KEY
from stewardry.sources.scratch import materialize_counting

TABLE_ATTRIBUTES = (
    "table_desc",
    "table_owner_in_source",
    "location",
    "certification_level",
)
LEVELS = ("system", "database", "schema")


def find_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Find table-level attributes that vary across a table's records, with the most frequent value."""
    return (
        silver.unpivot(TABLE_KEY, list(TABLE_ATTRIBUTES), "field_name", "value")
        .filter(is_given("value"))
        .groupBy(TABLE_KEY, "field_name", "value")
        .count()
        .groupBy(TABLE_KEY, "field_name")
        .agg(
            F.count("*").alias("distinct_values"),
            max_by_weight("value", "count").alias("top_value"),
            F.max("count").alias("top_count"),
            (F.sum("count") - F.max("count")).alias("other_count"),
        )
        .filter("distinct_values > 1")
    )


def find_id_conflicts(silver: DataFrame) -> DataFrame:
    """Find system, database and schema ids that map to more than one name.

    Returns one row per name, with each id's most frequent name marked `is_preferred`.
    """
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            F.col(f"{level}_id").alias("object_id"),
            F.col(f"{level}_name").alias("object_name"),
        )
        for level in LEVELS
    ]
    object_key = ["level", "object_id"]
    names, name_count = materialize_counting(
        silver.select(F.inline(F.array(*level_structs)))
        .filter(is_given("object_id") & is_given("object_name"))
        .groupBy(*object_key, "object_name")
        .agg(F.count("*").alias("column_count"))
    )
    conflicting_ids = (
        names.groupBy(*object_key)
        .agg(
            max_by_weight("object_name", "column_count").alias("preferred"),
            F.count("*").alias("names"),
        )
        .filter("names > 1")
    )
    is_preferred = (F.col("object_name") == F.col("preferred")).alias("is_preferred")
    conflicts = join_lookup(
        names, conflicting_ids, object_key, ["object_name"], "inner", name_count
    )
    return conflicts.select(*names.columns, is_preferred)


def find_term_conflicts(silver: DataFrame) -> DataFrame:
    """Find glossary terms whose columns have conflicting classifications or PII flags."""
    return (
        silver.filter("term_name IS NOT NULL")
        .groupBy("term_name", "security_classification")
        .agg(
            F.count("*").alias("columns"),
            F.count_if("pii_flag").alias("pii_true_count"),
            F.count_if(~F.col("pii_flag")).alias("pii_false_count"),
        )
        .groupBy("term_name")
        .agg(
            F.sum("columns").alias("column_count"),
            F.count("security_classification").alias("classification_count"),
            max_by_weight("security_classification", "columns").alias(
                "top_classification"
            ),
            *sum_columns("pii_true_count", "pii_false_count"),
        )
        .filter(
            "classification_count > 1 OR (pii_true_count > 0 AND pii_false_count > 0)"
        )
    )


def find_peer_outliers(summary: DataFrame) -> DataFrame:
    """Find tables whose column count differs from the mode among tables with the same name."""
    tables, table_count = materialize_counting(
        summary.filter(is_given("table_name")).select(*TABLE_IDENTITY, "column_count")
    )
    peer_stats = (
        tables.groupBy("table_name", "column_count")
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("peer_count"),
            F.max(F.struct("count", "column_count"))["column_count"].alias(
                "peer_standard"
            ),
        )
    )
    return (
        join_lookup(
            tables, peer_stats, ["table_name"], [TABLE_KEY], "inner", table_count
        )
        .withColumn("column_difference", F.col("column_count") - F.col("peer_standard"))
        .filter("column_difference != 0")
    )


def find_identical_layouts(silver: DataFrame, min_columns: int = 3) -> DataFrame:
    """Find groups of tables with the same set of column names.

    Each set is fingerprinted by its size and the XOR of its names' SHA-256 digests. XOR supports
    partial aggregation, so a table's names are never collected in one task, however wide it is.
    """
    digest_cols = [f"word_{index}" for index in range(4)]
    digest_parts = (
        F.conv(F.substring("digest", 16 * index + 1, 16), 16, -10).cast("bigint")
        for index in range(len(digest_cols))
    )
    layouts, table_count = materialize_counting(
        silver.filter(is_given("column_name"))
        .select(TABLE_KEY, "column_name")
        .distinct()
        .withColumn("digest", F.sha2("column_name", 256))
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("name_count"),
            *(
                F.bit_xor(part).alias(name)
                for name, part in zip(digest_cols, digest_parts)
            ),
        )
        .filter(F.col("name_count") >= min_columns)
    )
    fingerprint_cols = ["name_count", *digest_cols]
    groups = (
        layouts.groupBy(*fingerprint_cols)
        .agg(F.min(TABLE_KEY).alias("group_key"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    members = join_lookup(
        layouts, groups, fingerprint_cols, [TABLE_KEY], "inner", table_count
    )
    return members.select(TABLE_KEY, "group_key", "group_size", "name_count")
