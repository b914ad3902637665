"""The nightly refresh, and jobs that build one table with its dependencies and return it.

All jobs take the source table directory and the options of `Build.start`: `target`, `root`,
`run_id`, `rules`, `resume` and `view_prefix`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_or_zero
from stewardry.operators import silver, validation
from stewardry.operators.grouping import union_by_name
from stewardry.plans.build import Build
from stewardry.plans.ingest import landing_to_gold
from stewardry.schema import RECORD_FIELDS, SILVER_FIELDS, STREAMED_COLUMN
from stewardry.session import run_concurrently
from stewardry.sources import folders
from stewardry.sources.landing import read_extract
from stewardry.sources.scratch import materialize, new_scratch_path, temporary_scratch
from stewardry.sources.stored_table import new_label
from stewardry.sources.tables import read_table, table_path
from stewardry.sources.warehouse import Warehouse

# The tables that a refresh overwrites. Each rollup maps to the field holding its column count.
_REFRESHED_TABLES = {
    ("bronze", "raw_metadata"): None,
    ("silver", "silver_metadata_columns"): None,
    ("silver", "silver_table_profile"): "column_count",
    ("gold", "column_governance_detail"): None,
    ("gold", "table_governance_summary"): "total_columns",
    ("gold", "database_governance_summary"): "total_columns",
}


def load_bronze(build: Build, extract_path: str) -> None:
    """Overwrite Bronze with an extract and log the load."""
    spark = build.warehouse.spark
    source_file = posixpath.basename(str(extract_path).rstrip("/"))
    with temporary_scratch(spark):
        build.store_bronze(read_extract(spark, extract_path), source_file)
    build.log_load(source_file)


def refresh(
    spark: SparkSession, extract_path: str, target: str = "dev", **options
) -> Warehouse:
    """Ingest an extract (Parquet, .xlsx, .csv or .jsonl) and rebuild Silver and Gold from it.

    A failed step aborts the run, leaving its own table and those of later steps unchanged.
    """
    build = Build.start(spark, target, **options)
    _run_refresh(build, extract_path)
    return build.warehouse


def _run_refresh(build: Build, extract_path: str) -> None:
    load_bronze(build, extract_path)
    build.rebuild_and_publish()


def _bootstrap_log(warehouse: Warehouse, source_dir: str) -> None:
    """Seed a new warehouse's ingestion log from the source `ingestion_log` table, if it exists."""
    spark = warehouse.spark
    has_load_history = folders.exists(spark, table_path(source_dir, "ingestion_log"))
    if has_load_history and not warehouse.log.exists():
        load_history = read_table(spark, source_dir, "ingestion_log")
        warehouse.log.append(load_history.withColumn(STREAMED_COLUMN, F.lit(False)))


def _summarize_table_size(rows: DataFrame, layer: str, name: str) -> DataFrame:
    count_col = _REFRESHED_TABLES.get((layer, name))
    return rows.agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        (sum_or_zero(count_col) if count_col else F.lit(None).cast("bigint")).alias(
            "column_total"
        ),
    )


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each refreshed table's row count and, for rollups, the total columns covered."""
    tables = [warehouse.log, *(warehouse.table(*name) for name in _REFRESHED_TABLES)]
    return union_by_name(
        [
            _summarize_table_size(table.read(), table.layer, table.name)
            for table in tables
        ]
    )


def daily_metadata_refresh(
    spark: SparkSession, source_dir: str, target: str = "dev", **options
) -> DataFrame:
    """Run the nightly refresh from the source tables, and return the table inventory."""
    build = Build.start(spark, target, **options)
    _bootstrap_log(build.warehouse, source_dir)
    _run_refresh(build, table_path(source_dir, "raw_metadata"))
    return build_inventory(build.warehouse)


def refresh_resume_after_stop(
    spark: SparkSession, source_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Test recovery: stop a refresh partway through Gold, then resume from the persisted tables.

    Returns the database summary with the log's row count and latest record count, which a restart
    must not change.
    """
    extract_path = table_path(source_dir, "raw_metadata")
    root = root or new_scratch_path(spark)
    partial_build = Build.start(spark, root=root, **options)
    load_bronze(partial_build, extract_path)
    partial_build.silver_layer()
    partial_build.store_column_detail()

    warehouse = refresh(spark, extract_path, root=root, **{**options, "resume": True})
    log = warehouse.log.read()
    return warehouse.database_summary.read().withColumns(
        {
            "log_rows": log.agg(F.count("*")).scalar(),
            "logged_count": log.agg(F.max_by("record_count", "ingested_at")).scalar(),
        }
    )


def refresh_published_tables(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    view_prefix: str = "drill_",
    **options,
) -> DataFrame:
    """Test publishing: refresh from the extract, then from the uploads, and query by name.

    Returns the table sizes visible through the Spark catalog after each of the two nightly runs.
    """
    options = {
        **options,
        "root": root or new_scratch_path(spark),
        "view_prefix": view_prefix,
    }
    run_id = options.pop("run_id", None) or new_label()
    snapshots = []
    for run_number, job in enumerate((daily_metadata_refresh, landing_to_gold), 1):
        job(spark, source_dir, run_id=f"{run_id}.{run_number}", **options)
        sizes = [
            _summarize_table_size(
                spark.table(f"{view_prefix}{layer}.{name}"), layer, name
            )
            for layer, name in _REFRESHED_TABLES
        ]
        snapshots.append(
            materialize(
                union_by_name(sizes).select(F.lit(run_number).alias("night"), "*")
            )
        )
    return union_by_name(snapshots)


def bronze_records(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ingest every record of the extract into Bronze unchanged, and log the load."""
    build = Build.start(spark, **options)
    load_bronze(build, table_path(source_dir, "raw_metadata"))
    return build.warehouse.bronze.read().select(*RECORD_FIELDS)


def ingestion_log(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ingest the extract, and return the updated ingestion log, newest first."""
    build = Build.start(spark, **options)
    _bootstrap_log(build.warehouse, source_dir)
    load_bronze(build, table_path(source_dir, "raw_metadata"))
    return (
        build.warehouse.log.read()
        .drop(STREAMED_COLUMN)
        .orderBy(F.desc("ingested_at"), "source_file")
    )


def rejected_records(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Quarantine records with a missing ID, along with the reason, so they can be repaired."""
    build = Build.start(spark, **options)
    quarantine = build.warehouse.rejected_records
    rejected = silver.find_records_missing_ids(
        read_table(spark, source_dir, "raw_metadata")
    )
    quarantine.overwrite(rejected, build.run_id)
    return quarantine.read()


def start_from_silver(spark: SparkSession, source_dir: str, **options) -> Build:
    """Start a build and write its Silver table directly from the extract."""
    build = Build.start(spark, **options)
    build.store_silver(read_table(spark, source_dir, "raw_metadata"))
    return build


def silver_columns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build Silver: one cleaned, typed record per column, with its logical table key."""
    build = start_from_silver(spark, source_dir, **options)
    return build.warehouse.silver.read().select(*SILVER_FIELDS)


def table_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build each table's quality profile, checking its column count against the catalog standard."""
    build = start_from_silver(spark, source_dir, **options)
    build.store_profile()
    return build.warehouse.profile.read()


def column_governance_detail(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the Gold column table: a completeness score and three flags per column."""
    build = start_from_silver(spark, source_dir, **options)
    build.store_column_detail()
    return build.warehouse.column_detail.read()


def table_governance_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the official rollup: score, violations, tier and structure of each logical table."""
    build = start_from_silver(spark, source_dir, **options)
    build.store_profile()
    build.store_table_summary()
    return build.warehouse.table_summary.read()


def table_governance_by_table_id(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the legacy rollup by source table ID, which is kept for comparison."""
    build = start_from_silver(spark, source_dir, **options)
    build.store_table_id_summary()
    return build.warehouse.table_id_summary.read()


def database_governance_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the rollup per database and schema."""
    build = start_from_silver(spark, source_dir, **options)
    build.store_profile()
    build.store_table_summary()
    build.store_database_summary()
    return build.warehouse.database_summary.read()


def grain_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build all four Gold tables, and reconcile their persisted totals across grains."""
    build = start_from_silver(spark, source_dir, **options)
    build.store_profile()
    run_concurrently(spark, build.gold_layer, build.store_table_id_summary)
    warehouse = build.warehouse
    gold_tables = (
        warehouse.column_detail,
        warehouse.table_id_summary,
        warehouse.table_summary,
        warehouse.database_summary,
    )
    return validation.reconcile_grains(*(table.read() for table in gold_tables))
