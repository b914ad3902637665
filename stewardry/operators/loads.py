"""Ingestion checks: file manifests, schema drift and load volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.cleaning import is_given
from stewardry.operators.ordering import with_global_position
from stewardry.operators.skew import join_lookup
from stewardry.schema import RECORD_FIELDS
from stewardry.sources.landing import infer_file_format
from stewardry.sources.scratch import materialize_counting


def build_manifest(files_df: DataFrame) -> DataFrame:
    """List each file's format and size, with `copy_of` linking duplicate uploads to the original.

    Contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    manifest_df, file_count = materialize_counting(
        files_df.select(
            "source_file",
            infer_file_format().alias("file_format"),
            F.length("content").cast("bigint").alias("size_bytes"),
            "modified_at",
            F.sha2("content", 256).alias("digest"),
        )
    )
    earliest_file = F.min(F.struct("modified_at", "source_file"))["source_file"]
    originals_df = (
        manifest_df.groupBy("digest")
        .agg(earliest_file.alias("copy_of"), F.count("*").alias("uploads"))
        .filter("uploads > 1")
    )
    return (
        join_lookup(
            manifest_df,
            originals_df,
            ["digest"],
            ["source_file"],
            most_per_key=file_count,
        )
        .withColumn("copy_of", F.nullif("copy_of", "source_file"))
        .drop("digest", "uploads")
    )


def _find_field_position(field_names: Column) -> Column:
    return F.nullifzero(F.array_position(field_names, F.col("field_name"))).cast("int")


def detect_header_drift(headers_df: DataFrame) -> DataFrame:
    """Return the header `status` per file and field: ok, moved, missing or unexpected."""
    expected_fields = F.lit(list(RECORD_FIELDS))
    all_fields = F.array_union(expected_fields, F.coalesce("header", expected_fields))
    status = (
        F.when(F.isnull("actual_position"), "missing")
        .when(F.isnull("expected_position"), "unexpected")
        .when(F.col("actual_position") == F.col("expected_position"), "ok")
        .otherwise("moved")
    )
    return (
        headers_df.withColumn("field_name", F.explode(all_fields))
        .filter(is_given("field_name"))
        .select(
            "source_file",
            "field_name",
            _find_field_position(expected_fields).alias("expected_position"),
            _find_field_position(F.col("header")).alias("actual_position"),
        )
        .withColumn("status", status)
    )


def profile_schema(extract_df: DataFrame) -> DataFrame:
    """Compare types and count non-null values for each field in the expected or actual schema."""
    expected_types = dict.fromkeys(RECORD_FIELDS, "string")
    actual_types = dict(extract_df.dtypes)
    field_profiles = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.lit(expected_types.get(name)).cast("string").alias("expected_type"),
            F.lit(actual_types.get(name)).cast("string").alias("actual_type"),
            F.count(F.col(f"`{name}`") if name in actual_types else F.lit(None)).alias(
                "value_count"
            ),
        )
        for name in expected_types | actual_types
    ]
    return (
        extract_df.agg(F.array(*field_profiles).alias("fields"))
        .select(F.inline("fields"))
        .withColumn("is_as_declared", F.equal_null("expected_type", "actual_type"))
    )


def build_log_entries(counts_df: DataFrame) -> DataFrame:
    """Build log entries from each `source_file` and `record_count`, with a shared timestamp."""
    return counts_df.select(
        "record_count", F.current_timestamp().alias("ingested_at"), "source_file"
    )


def count_records_per_file(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's `record_count`, using 0 for files with no records."""
    counts_df = records_df.groupBy("source_file").count()
    return (
        files_df.select("source_file")
        .join(counts_df, "source_file", "left")
        .select("source_file", F.zeroifnull("count").alias("record_count"))
    )


def compute_load_volumes(log_df: DataFrame) -> DataFrame:
    """Count files and records per load after deduplicating log entries."""
    return (
        log_df.distinct()
        .groupBy("ingested_at")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.sum("record_count").alias("record_count"),
        )
    )


def build_load_history(log_df: DataFrame) -> DataFrame:
    """Number loads from newest to oldest and add the record count change since the prior load."""
    loads_df = with_global_position(
        compute_load_volumes(log_df), [F.desc("ingested_at")]
    )
    previous_df = loads_df.select(
        (F.col("position") - 1).alias("position"),
        F.col("record_count").alias("older_count"),
    )
    record_change = (F.col("record_count") - F.col("older_count")).alias(
        "record_change"
    )
    return loads_df.join(previous_df, "position", "left").select(
        "ingested_at", "position", "file_count", "record_count", record_change
    )
