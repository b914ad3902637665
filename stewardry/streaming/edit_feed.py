"""Streaming jobs over the change feed of catalog edits.

Edits may be days late and delivered twice, and none may be dropped, so no stream has a watermark.
Each job takes a `Pace` (`pace`) and `Build.start` options, and returns its stored table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_columns
from stewardry.functions.cleaning import has_ids
from stewardry.functions.clock import MICROS_PER_HOUR, micros_between, utc_hour
from stewardry.operators import edits, gold
from stewardry.operators.dashboard import compute_compliance_pct
from stewardry.operators.grouping import union_by_name
from stewardry.operators.sieve import bloom_semi_join
from stewardry.plans.build import Build
from stewardry.plans.changes import read_merged_silver
from stewardry.plans.incremental import merge_updates
from stewardry.plans.layers import resolve_layers
from stewardry.rules import FLAG_COUNTS, FLAGS
from stewardry.schema import COLUMN_KEY, DELETED_COLUMN
from stewardry.sources.scratch import materialize, temporary_scratch
from stewardry.sources.stored_table import Table, exclude_deleted
from stewardry.sources.tables import stream_table
from stewardry.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_or_empty,
    run_stream,
    stateful_sink,
)


def _read_update_stream(spark: SparkSession, source_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, source_dir, "metadata_updates", pace.files_per_batch)


def stream_silver_upsert(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Upsert each micro-batch of edits into Silver. The table itself is the only state."""
    build = Build.start(spark, **options)
    build.ensure_silver(source_dir)
    merge_batch = partial(merge_updates, build.warehouse)
    run_stream(
        _read_update_stream(spark, source_dir, pace),
        build.warehouse,
        "silver_upsert",
        merge_batch,
        pace,
    )
    return read_merged_silver(build.warehouse)


def _system_count_deltas(columns: DataFrame, sign: int) -> DataFrame:
    """Return each column's signed contribution to its system's counts."""
    flag_deltas = (
        (F.col(flag).cast("int") * sign).alias(name)
        for flag, name in zip(FLAGS, FLAG_COUNTS)
    )
    return columns.select(
        "system_name", F.lit(sign).alias("total_columns"), *flag_deltas
    )


def _system_kpis(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("system_name")
        .agg(*sum_columns("total_columns", *FLAG_COUNTS))
        .filter("total_columns > 0")
        .withColumn("owned_pct", compute_compliance_pct("unowned_count"))
        .withColumn("certified_pct", compute_compliance_pct("uncertified_count"))
    )


def stream_system_kpis(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Incrementally update each system's ownership, certification and PII KPIs.

    A narrow state table stores each column's system and flags. Each batch looks up its columns
    once, adds the new records to the KPIs and subtracts the records they replace, so the full
    catalog is aggregated only after a refresh has loaded a new one.
    """
    warehouse = Build.start(spark, **options).warehouse
    flags_table = warehouse.table("silver", "live_column_flags")
    kpi_table = warehouse.table("gold", "live_system_kpis")
    state_columns = (*COLUMN_KEY, "system_name", *FLAGS)

    def initialize_from_latest_load() -> str:
        load_label = warehouse.silver.last_label("full") or "extract"
        if flags_table.last_label("full") != load_label:
            with temporary_scratch(spark):
                initial_flags = gold.with_flags(
                    resolve_layers(warehouse, source_dir).extracted_for_storing()
                )
                # Skip bucketing: a bucket would hold millions of narrow rows, sorted by one task.
                flags_table.overwrite(
                    initial_flags.select(*state_columns), load_label, bucketed=False
                )
        if flags_table.last_label() == load_label:
            kpi_table.overwrite(
                _system_kpis(_system_count_deltas(flags_table.read(), 1)), load_label
            )
        return load_label

    def update_kpis(batch: DataFrame, batch_label: str) -> None:
        label = f"{initialize_from_latest_load()}.{batch_label}"
        if kpi_table.has(label):
            return
        flagged = gold.with_flags(edits.to_change_records(batch))
        changes = materialize(
            flagged.select(*state_columns, *edits.APPLIED_EDIT_COLUMNS, DELETED_COLUMN)
        )
        snapshot = flags_table.read(kpi_table.last_label(), with_deleted=True)
        existing = materialize(bloom_semi_join(snapshot, changes, COLUMN_KEY))
        flags_table.upsert(edits.filter_newer_changes(changes, existing), label)
        applied = flags_table.written_by(label)
        added = applied.filter(~F.col(DELETED_COLUMN))
        retracted = exclude_deleted(existing).join(applied, COLUMN_KEY, "left_semi")
        counts = [
            kpi_table.read(),
            _system_count_deltas(added, 1),
            _system_count_deltas(retracted, -1),
        ]
        kpi_table.overwrite(_system_kpis(union_by_name(counts)), label)

    initialize_from_latest_load()
    run_stream(
        _read_update_stream(spark, source_dir, pace),
        warehouse,
        "system_kpis",
        update_kpis,
        pace,
    )
    unlabeled_risk = F.col("pii_non_compliant_count").alias("unlabeled_risk")
    return kpi_table.read().select(
        "system_name", "total_columns", unlabeled_risk, "owned_pct", "certified_pct"
    )


def stream_pii_alerts(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Write one alert per edit that leaves PII unclassified.

    Deduplication runs after the filter, so the streaming state holds only alert ids.
    """
    warehouse = Build.start(spark, **options).warehouse
    alerts_table = warehouse.table("alerts", "unlabeled_pii")
    alerts = edits.build_pii_alerts(_read_update_stream(spark, source_dir, pace))
    run_stream(
        alerts, warehouse, "pii_alerts", stateful_sink(alerts_table, Table.append), pace
    )
    return read_or_empty(alerts_table, alerts.schema)


def stream_regression_alerts(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Write one alert per edit and cleared governance field that was populated in the extract.

    The alerts table is the only state: redelivered edits are deduplicated against existing alerts.
    """
    build = Build.start(spark, **options)
    build.ensure_silver(source_dir)
    alerts_table = build.warehouse.table("alerts", "emptied_fields")

    def build_alerts(incomplete_edits: DataFrame) -> DataFrame:
        return edits.find_regressions(
            build.warehouse.silver.read_as_loaded(), incomplete_edits, build.rules
        )

    def append_alerts(batch: DataFrame, label: str) -> None:
        if alerts_table.exists():
            update_ids = batch.select("update_id").distinct()
            existing_alerts = alerts_table.read().join(
                update_ids, "update_id", "left_semi"
            )
            batch = batch.distinct().join(existing_alerts, "update_id", "left_anti")
        alerts_table.append(build_alerts(batch), label)

    edit_stream = edits.find_incomplete_edits(
        _read_update_stream(spark, source_dir, pace), build.rules
    )
    run_stream(edit_stream, build.warehouse, "regression_alerts", append_alerts, pace)
    return (
        alerts_table.read()
        if alerts_table.exists()
        else build_alerts(spark.createDataFrame([], edit_stream.schema))
    )


def stream_hourly_changes(
    spark: SparkSession, source_dir: str, pace: Pace = AVAILABLE_NOW, **options
) -> DataFrame:
    """Maintain hourly edit counts by event time. A late edit updates the hour it was made in."""
    warehouse = Build.start(spark, **options).warehouse
    counts_table = warehouse.table("monitoring", "hourly_changes")
    is_accepted = F.col("is_accepted")
    is_deleted = F.col("is_deleted")
    hourly_counts = (
        _read_update_stream(spark, source_dir, pace)
        .select(
            "update_id",
            is_deleted,
            utc_hour("changed_at").alias("hour_start"),
            has_ids().alias("is_accepted"),
            (micros_between("changed_at", "received_at") > MICROS_PER_HOUR).alias(
                "is_late"
            ),
        )
        .dropDuplicates(["update_id"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("update_count"),
            F.count_if(~is_accepted).alias("rejected_count"),
            F.count_if(is_accepted & is_deleted).alias("delete_count"),
            F.count_if(is_accepted & ~is_deleted).alias("upsert_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    sink = stateful_sink(counts_table, Table.upsert)
    run_stream(
        hourly_counts, warehouse, "hourly_changes", sink, pace, output_mode="update"
    )
    return read_or_empty(counts_table, hourly_counts.schema)
