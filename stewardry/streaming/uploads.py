"""Streaming jobs over raw records: ingest uploads into Bronze and score tables from an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_columns
from stewardry.operators import gold, silver
from stewardry.operators.grouping import (
    get_min_per_key,
    union_by_name,
    semi_join_null_safe,
)
from stewardry.plans.build import Build
from stewardry.plans.ingest import load_uploads
from stewardry.schema import (
    DELETED_COLUMN,
    RECORD_FIELDS,
    REGISTRATION_KEY,
    SOURCE_SCHEMAS,
    STREAMED_COLUMN,
    TABLE_IDENTITY,
)
from stewardry.sources.landing import (
    filter_by_format,
    read_batch_records,
    stream_uploads,
)
from stewardry.sources.scratch import cached, materialize
from stewardry.sources.stored_table import Table
from stewardry.sources.tables import stream_table
from stewardry.streaming.runner import AVAILABLE_NOW, Pace, read_or_empty, run_stream


def stream_bronze_ingest(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Append each incoming upload's records to Bronze and log the file once.

    Returns the ingestion log entries for streamed files, excluding those written by refreshes.
    """
    warehouse = Build.start(spark, **options).warehouse

    def read_streamed_log() -> DataFrame:
        log = read_or_empty(
            warehouse.log,
            f"{SOURCE_SCHEMAS['ingestion_log']}, {STREAMED_COLUMN} boolean",
        )
        return log.filter(STREAMED_COLUMN).select(
            "source_file", "record_count", "ingested_at"
        )

    def ingest_batch(files: DataFrame, label: str) -> None:
        if "path" in files.columns:
            # If a file name has a glob character, Spark's file source relists the whole directory.
            files = files.distinct().join(
                read_streamed_log(), "source_file", "left_anti"
            )
        with cached(files):
            parsed = read_batch_records(files)
            load_uploads(
                warehouse, filter_by_format(files), parsed, label, streamed=True
            )

    upload_stream = stream_uploads(spark, source_dir, pace.files_per_batch)
    run_stream(upload_stream, warehouse, "uploads", ingest_batch, pace)
    return read_streamed_log()


def _select_new_winners(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming registrations that take precedence over the stored row or have a new key."""
    # Existing rows have a null `is_new`, so they sort before identical incoming rows.
    candidates = union_by_name([existing, incoming.withColumn("is_new", F.lit(True))])
    deduplicated = get_min_per_key(
        candidates, REGISTRATION_KEY, [*RECORD_FIELDS, "is_new"]
    )
    return deduplicated.filter("is_new").drop("is_new")


def _upsert_winners(
    batch: DataFrame, label: str, target: Table, as_of: str | None
) -> DataFrame:
    """Upsert deduplicated registrations. Return written rows with `sign` 1, replaced rows with -1.

    The target table is scanned once, at the snapshot labelled `as_of`.
    """
    if as_of is None:
        target.upsert(silver.deduplicate_registrations(batch), label)
        return target.written_by(label).withColumn("sign", F.lit(1))
    incoming = silver.get_registrations(batch)
    incoming_keys = incoming.select(*REGISTRATION_KEY).distinct()
    existing = materialize(
        target.read(as_of).join(incoming_keys, REGISTRATION_KEY, "left_semi")
    )
    target.upsert(_select_new_winners(incoming, existing), label)
    added = target.written_by(label)
    retracted = existing.join(added, REGISTRATION_KEY, "left_semi")
    return union_by_name(
        [added.withColumn("sign", F.lit(1)), retracted.withColumn("sign", F.lit(-1))]
    )


def stream_table_summary(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Incrementally update each table's score as extract records arrive, in any order.

    One deduplicated registration is stored per column. Each batch adds its upserted records to
    their tables' aggregates and subtracts the records they replace; other tables are not touched.
    """
    build = Build.start(spark, **options)
    registrations_table = build.warehouse.table("silver", "live_registrations")
    summary_table = build.warehouse.table("gold", "live_table_summary")

    def update_scores(batch: DataFrame, label: str) -> None:
        if summary_table.has(label):
            return
        last_label = summary_table.last_label()
        deltas = silver.clean_registrations(
            _upsert_winners(batch, label, registrations_table, last_label),
            keep=["sign"],
        )
        totals = gold.aggregate_by_table(deltas, *gold.tallies(build.rules, "sign"))
        if last_label:
            previous_totals = semi_join_null_safe(
                summary_table.read(), totals, TABLE_IDENTITY
            ).select(*totals.columns)
            totals = gold.aggregate_by_table(
                previous_totals.union(totals), *sum_columns(*gold.ADDITIVE_FIELDS)
            )
        scored = gold.with_table_score(totals, build.rules)
        summary_table.upsert(
            scored.withColumn(DELETED_COLUMN, F.col("total_columns") == 0), label
        )

    records = stream_table(spark, source_dir, "raw_metadata", pace.files_per_batch)
    run_stream(records, build.warehouse, "table_summary", update_scores, pace)
    if not summary_table.exists():
        return gold.score_tables(
            silver.to_silver(spark.createDataFrame([], records.schema))
        )
    return summary_table.read().select(*TABLE_IDENTITY, *gold.SCORE_FIELDS)
