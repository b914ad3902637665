"""Jobs and reports for catalog edits made after the extract.

Jobs that write tables accept the options of `Build.start`. Reports read `metadata_updates` from
`source_dir`, which defaults to `folder` and must be set when `folder` is a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import edits, gold, history, silver
from stewardry.plans.build import Build
from stewardry.plans.incremental import refresh_incrementally, merge_updates
from stewardry.plans.layers import open_layers
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import SILVER_FIELDS
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import read_table
from stewardry.sources.warehouse import Warehouse


def _read_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "metadata_updates")


def read_merged_silver(warehouse: Warehouse) -> DataFrame:
    """Read the Silver table with `last_update_id`, which is null for unedited records."""
    records = warehouse.silver.read()
    if "last_update_id" not in records.columns:
        return records.selectExpr(
            *SILVER_FIELDS, "CAST(NULL AS BIGINT) AS last_update_id"
        )
    return records.select(*SILVER_FIELDS, "last_update_id")


def silver_merge_updates(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Merge inserts, updates and deletes into the Silver table without a full reload."""
    build = Build.start(spark, **options)
    build.ensure_silver(source_dir)
    merge_updates(
        build.warehouse, _read_updates(spark, source_dir), f"{build.run_id}.edits"
    )
    return read_merged_silver(build.warehouse)


def gold_incremental_refresh(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge the edits and incrementally refresh the table summary to match a full rebuild."""
    build = Build.start(spark, **options)
    warehouse = build.warehouse
    warehouse.require_rules(build.rules)
    build.ensure_silver(source_dir)
    if not warehouse.table_summary.exists():
        records = warehouse.silver.read()
        scores = gold.score_tables(records, build.rules)
        summary = gold.table_summary(
            scores, materialize(silver.compute_table_structure(records))
        )
        warehouse.record_rules(warehouse.silver.last_label(), build.rules)
        warehouse.table_summary.overwrite(summary, warehouse.silver.last_label())
    merge_updates(warehouse, _read_updates(spark, source_dir), f"{build.run_id}.edits")
    refresh_incrementally(warehouse, build.rules)
    return warehouse.table_summary.read()


def column_history(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write the SCD Type 2 history of each column's steward, labels and score."""
    build = Build.start(spark, **options)
    records = silver.to_silver(read_table(spark, source_dir, "raw_metadata"))
    versions = history.build_column_versions(
        records, _read_updates(spark, source_dir), build.rules
    )
    history_table = build.warehouse.table("silver", "column_history")
    history_table.overwrite(versions, build.run_id)
    return history_table.read()


def snapshot_diff(
    spark: SparkSession,
    folder: str,
    source_dir: str | None = None,
    rules: Rules = OFFICIAL_RULES,
) -> DataFrame:
    """Return the column records that the edits add, remove or change, with the changed fields."""
    updates = _read_updates(spark, source_dir or folder)
    return edits.snapshot_diff(
        open_layers(spark, folder).extracted_silver, updates, rules
    )


def maturity_transitions(
    spark: SparkSession,
    folder: str,
    source_dir: str | None = None,
    rules: Rules = OFFICIAL_RULES,
) -> DataFrame:
    """Count the tables that the edits move between tiers, to track remediation progress."""
    updates = _read_updates(spark, source_dir or folder)
    return edits.maturity_transitions(
        open_layers(spark, folder).extracted_silver, updates, rules
    )


def daily_kpi_trend(
    spark: SparkSession,
    folder: str,
    source_dir: str | None = None,
    rules: Rules = OFFICIAL_RULES,
) -> DataFrame:
    """Reconstruct the KPIs as of each nightly refresh."""
    updates = _read_updates(spark, source_dir or folder)
    return history.compute_kpi_trend(
        open_layers(spark, folder).extracted_silver, updates, rules
    )


def pii_violation_episodes(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Return each period in which a column contained unclassified PII, and how it ended."""
    updates = _read_updates(spark, source_dir or folder)
    return history.find_pii_episodes(
        open_layers(spark, folder).extracted_silver, updates
    )
