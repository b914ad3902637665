"""Governance metrics broken down by hierarchy, steward, domain and missing-field pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_columns
from stewardry.functions.cleaning import or_placeholder
from stewardry.functions.rounding import mean_table_score, percentage
from stewardry.functions.scoring import missing_fields
from stewardry.operators.dashboard import (
    build_kpi_components,
    build_kpi_sums,
    build_kpi_columns,
)
from stewardry.operators.gold import (
    aggregate_by_table,
    tallied_score,
    tallies,
    with_table_score,
)
from stewardry.operators.silver import aggregate_domain
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import TABLE_KEY


def summarize_by_hierarchy(tables: DataFrame) -> DataFrame:
    """Roll up KPIs to the schema, database, system and catalog levels."""
    hierarchy_cols = ("system_name", "database_name", "schema_name")
    schema_totals = tables.groupBy(
        *(or_placeholder(name).alias(name) for name in hierarchy_cols)
    ).agg(*build_kpi_sums())
    level = (
        F.when(F.isnull("system_name"), "catalog")
        .when(F.isnull("database_name"), "system")
        .when(F.isnull("schema_name"), "database")
        .otherwise("schema")
    )
    level_totals = schema_totals.rollup(*hierarchy_cols).agg(
        *sum_columns(*build_kpi_components())
    )
    return level_totals.select(
        level.alias("level"), *hierarchy_cols, *build_kpi_columns()
    )


def summarize_by_steward(silver: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Summarize workload, completeness and open violations by steward (null if unowned)."""
    return (
        silver.groupBy("data_steward")
        .agg(F.count_distinct(TABLE_KEY).alias("table_count"), *tallies(rules))
        .select(
            "data_steward",
            F.col("total_columns").alias("column_count"),
            "table_count",
            tallied_score(rules).alias("avg_completeness_pct"),
            "pii_non_compliant_count",
            "uncertified_count",
        )
    )


def summarize_by_domain(silver: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Summarize table metrics by business domain (null for untagged tables).

    Domain and score are computed in one pass. The few tables that share a key get the same domain.
    """
    return (
        with_table_score(
            aggregate_by_table(silver, aggregate_domain(), *tallies(rules)), rules
        )
        .withColumn("domain", F.max("domain").over(Window.partitionBy(TABLE_KEY)))
        .groupBy("domain")
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(F.col("maturity_tier") == "Low").alias("low_tables"),
            *sum_columns("total_columns", "pii_non_compliant_count", "unowned_count"),
            mean_table_score().alias("avg_completeness_pct"),
        )
    )


def count_missing_field_patterns(
    silver: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Count each combination of missing fields per system.

    Each window partition has one row per combination, at most 64 under the official rules.
    """
    system_total = F.sum("column_count").over(Window.partitionBy("system_name"))
    return (
        silver.groupBy("system_name", missing_fields(rules).alias("missing_fields"))
        .agg(F.count("*").alias("column_count"))
        .withColumn("system_pct", percentage(F.col("column_count"), system_total, 2))
    )


def compute_invalid_record_rates(silver: DataFrame) -> DataFrame:
    """Compute each table's invalid record percentage, where its reported counts are usable."""
    count_cols = ("total_record_count", "invalid_record_count")
    total_count, invalid_count = map(F.col, count_cols)
    status = (
        F.when(total_count.isNull() | invalid_count.isNull(), "unknown")
        .when((invalid_count < 0) | (invalid_count > total_count), "inconsistent")
        .when(total_count == 0, "empty")
        .otherwise("measured")
    )
    # Cap at 100, because counts wider than 53 bits lose precision as doubles.
    invalid_pct = F.least(invalid_count * 100.0 / total_count, F.lit(100.0))
    return (
        silver.groupBy(TABLE_KEY)
        .agg(*(F.max(name).alias(name) for name in count_cols))
        .withColumn("status", status)
        .withColumn("invalid_pct", F.when(F.col("status") == "measured", invalid_pct))
    )
