"""Executive dashboard datasets, queried individually or published together, and Gold previews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_or_zero
from stewardry.operators import dashboard, gold
from stewardry.operators.grouping import union_by_name
from stewardry.plans.build import Build
from stewardry.plans.layers import StoredLayers, open_layers
from stewardry.schema import COLUMN_KEY, TABLE_KEY
from stewardry.session import run_concurrently
from stewardry.sources.scratch import temporary_scratch
from stewardry.sources.warehouse import Warehouse

PREVIEW_ROWS = 20


def exec_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs: tables, columns, completeness, certified and owned shares, unlabeled PII."""
    return dashboard.kpi_row(open_layers(spark, folder).table_scores)


def maturity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of logical tables in each maturity tier."""
    return dashboard.tier_distribution(open_layers(spark, folder).table_scores)


def completeness_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """List all tables in ascending order of completeness."""
    return dashboard.worst_first(open_layers(spark, folder).table_scores)


def compliance_risk(spark: SparkSession, folder: str) -> DataFrame:
    """List tables with unclassified PII in descending order of violation count."""
    return dashboard.riskiest_first(open_layers(spark, folder).table_scores)


def column_drilldown(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Return the column records for the given table key, defaulting to the largest table."""
    layers = open_layers(spark, folder)
    return dashboard.drilldown(layers.column_detail, layers.table_scores, key)


def table_selector(spark: SparkSession, folder: str) -> DataFrame:
    """List the keys available in the drill-down's table filter."""
    return dashboard.selectable_keys(open_layers(spark, folder).table_scores)


def certification_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return column counts and shares per certification level, showing null as Uncertified."""
    return dashboard.compute_certification_distribution(
        open_layers(spark, folder).column_detail
    )


def preview_columns(
    spark: SparkSession, folder: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the Gold column table, ordered by id."""
    return open_layers(spark, folder).column_detail.orderBy(*COLUMN_KEY).limit(rows)


def preview_tables(
    spark: SparkSession, folder: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the Gold table summary, ordered by key."""
    return (
        open_layers(spark, folder)
        .table_summary.orderBy(*dashboard.TIE_BREAK_COLUMNS)
        .limit(rows)
    )


def preview_databases(
    spark: SparkSession, folder: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the Gold database summary, ordered by name."""
    databases = gold.database_summary(open_layers(spark, folder).table_summary)
    return databases.orderBy("database_name", "system_name", "schema_name").limit(rows)


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Write all six datasets from the latest Gold build, so the dashboard tiles are consistent.

    Returns each dataset's row count and a control total for reconciliation.
    """
    layers = StoredLayers(warehouse)
    summary = layers.table_summary
    detail = layers.column_detail
    datasets = {
        "exec_summary": (dashboard.kpi_row, sum_or_zero("total_columns")),
        "maturity_distribution": (
            dashboard.tier_distribution,
            sum_or_zero("table_count"),
        ),
        "completeness_by_table": (dashboard.worst_first, sum_or_zero("total_columns")),
        "compliance_risk": (
            dashboard.riskiest_first,
            sum_or_zero("pii_non_compliant_count"),
        ),
        "column_drilldown": (
            partial(dashboard.drilldown, detail),
            F.count_if("unowned"),
        ),
        "table_selector": (dashboard.selectable_keys, F.count_distinct(TABLE_KEY)),
    }

    def publish(name: str) -> DataFrame:
        build_dataset, control_total = datasets[name]
        table = warehouse.table("dashboard", name)
        if not table.has(layers.build):
            table.overwrite(build_dataset(summary), layers.build)
        return table.read(layers.build).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            control_total.alias("check_total"),
        )

    with temporary_scratch(warehouse.spark):
        return union_by_name(
            run_concurrently(
                warehouse.spark, *(partial(publish, name) for name in datasets)
            )
        )


def dashboard_refresh(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish all dashboard datasets from one Gold build, creating or completing it if needed."""
    build = Build.start(spark, **options)
    warehouse = build.warehouse
    if not warehouse.column_detail.has(warehouse.published_build()):
        warehouse.require_rules(build.rules)
        build.ensure_silver(source_dir)
        build = Build(warehouse, build.rules, warehouse.silver.last_label())
        run_concurrently(spark, build.store_profile, build.store_column_detail)
        build.store_table_summary()
    return publish_dashboard(warehouse)
