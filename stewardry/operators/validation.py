"""Build validation: layer reconciliation, id integrity and the effects of cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import flag_counts, sum_or_zero, sum_columns
from stewardry.functions.cleaning import TYPED_FIELDS, flag, has_ids
from stewardry.functions.rounding import mean_table_score, percentage, rounded_ratio
from stewardry.operators.gold import (
    build_record_contributions,
    tallied_score,
    with_completeness,
)
from stewardry.operators.grouping import union_by_name
from stewardry.rules import (
    BASELINE_MISSING_PCT,
    FLAG_COUNTS,
    OFFICIAL_RULES,
    STRUCTURAL_FIELDS,
    TIERS,
    Rules,
)
from stewardry.schema import COLUMN_KEY, TABLE_IDENTITY, TABLE_KEY


def _aggregate_per_field(
    df: DataFrame, measures: Mapping[str, list[Column]]
) -> DataFrame:
    """Return one row per field, with `total_rows` and that field's aggregates, in a single pass."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"), F.count("*").alias("total_rows"), *aggs
        )
        for name, aggs in measures.items()
    ]
    return df.agg(F.array(*field_structs).alias("fields")).select(F.inline("fields"))


def _union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    row_counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return _union_with_labels("table_name", row_counts)


def reconcile_layers(log: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile the latest logged load with Bronze and Silver: one row of counts and differences.

    Only the row count of `silver` is used.
    """
    latest_load = log.filter(
        F.col("ingested_at") == log.agg(F.max("ingested_at")).scalar()
    )
    logged_count = F.col("logged_count")
    bronze_count = F.col("bronze_count")
    silver_count = F.col("silver_count")
    null_id_count = F.count_if(~has_ids())
    return (
        bronze.agg(
            F.count("*").alias("bronze_count"), null_id_count.alias("null_id_count")
        )
        .withColumn(
            "logged_count", latest_load.distinct().agg(F.sum("record_count")).scalar()
        )
        .withColumn("silver_count", silver.agg(F.count("*")).scalar())
        .select(
            logged_count,
            bronze_count,
            "null_id_count",
            (bronze_count - F.col("null_id_count") - silver_count).alias(
                "duplicate_count"
            ),
            silver_count,
            (logged_count - silver_count).alias("dropped_count"),
            (bronze_count - logged_count).alias("unlogged_count"),
            (logged_count == silver_count).alias("counts_match"),
        )
    )


def compute_id_cardinality(column_ids: DataFrame) -> DataFrame:
    """Count how many ids of each type map to 1, 2, 3... ids of the other type.

    The id pairs are unique, so a row count equals the number of distinct related ids.
    """
    return (
        column_ids.unpivot([], COLUMN_KEY, "id_field", "id")
        .groupBy("id_field", "id")
        .agg(F.count("*").alias("partner_count"))
        .groupBy("id_field", "partner_count")
        .agg(F.count("*").alias("id_count"))
    )


def compute_table_stats(tables: DataFrame) -> DataFrame:
    """Return one row with the table count, column count statistics and distinct name count."""
    return tables.agg(
        F.count("*").alias("table_count"),
        sum_or_zero("total_columns").alias("column_count"),
        rounded_ratio(F.sum("total_columns"), F.count("*"), 1).alias("avg_columns"),
        F.min("total_columns").alias("min_columns"),
        F.max("total_columns").alias("max_columns"),
        F.count_distinct("table_name").alias("distinct_table_names"),
    )


def compare_grains(grains: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the size, completeness and maturity distribution of table scores at each `grain`."""
    tier_percentages = (
        percentage(F.count_if(F.col("maturity_tier") == tier), F.count("*")).alias(
            f"{tier.lower()}_pct"
        )
        for tier in TIERS
    )
    measures = [
        F.count("*").alias("table_count"),
        sum_or_zero("total_columns").alias("column_count"),
        mean_table_score().alias("avg_completeness_pct"),
        *tier_percentages,
    ]
    return _union_with_labels(
        "grain", {name: tables.agg(*measures) for name, tables in grains.items()}
    )


def reconcile_grains(
    detail: DataFrame,
    by_table_id: DataFrame,
    by_table: DataFrame,
    by_database: DataFrame,
) -> DataFrame:
    """Return column and violation totals for the four Gold tables, with a `matches_detail` flag."""
    measures = ("total_columns", *FLAG_COUNTS)
    row_count = F.count("*").alias("row_count")
    database_count_cols = (
        "total_pii_noncompliant",
        "total_unowned_columns",
        "total_uncertified_columns",
    )
    rollups = {
        "table_id": by_table_id,
        "logical": by_table,
        "database": by_database.withColumnsRenamed(
            dict(zip(database_count_cols, FLAG_COUNTS))
        ),
    }
    detail_totals = detail.agg(
        row_count, F.count("*").alias("total_columns"), *flag_counts()
    )
    rollup_totals = {
        grain: df.agg(row_count, *sum_columns(*measures))
        for grain, df in rollups.items()
    }
    measure_values = F.array(*measures)
    return _union_with_labels(
        "grain", {"column": detail_totals, **rollup_totals}
    ).withColumn(
        "matches_detail",
        measure_values == detail_totals.select(measure_values).scalar(),
    )


def check_structural_integrity(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and blank values of each structural field in each `layer`."""
    measures = {
        field: [
            F.count_if(F.isnull(field)).alias("null_count"),
            F.count_if(F.trim(field) == "").alias("blank_count"),
        ]
        for field in STRUCTURAL_FIELDS
    }
    layer_counts = {
        name: _aggregate_per_field(df, measures) for name, df in layers.items()
    }
    return _union_with_labels("layer", layer_counts).withColumn(
        "violation_count", F.col("null_count") + F.col("blank_count")
    )


def compute_missing_rates(
    silver: DataFrame, baseline: Mapping[str, float] = BASELINE_MISSING_PCT
) -> DataFrame:
    """Compare each field's missing rate to its baseline. A positive difference is a regression."""
    measures = {}
    for field, expected_pct in baseline.items():
        missing_count = F.count_if(F.isnull(field))
        measures[field] = [
            missing_count.alias("missing_count"),
            percentage(missing_count, F.count("*")).alias("missing_pct"),
            F.lit(float(expected_pct)).alias("expected_pct"),
        ]
    difference = F.round(F.col("missing_pct") - F.col("expected_pct"), 1)
    return _aggregate_per_field(silver, measures).withColumn(
        "difference_pct", difference
    )


def compute_rule_counts(
    bronze: DataFrame, silver: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Compute completeness and violations before and after cleaning. Bronze blanks count as filled."""
    sums = [
        sum_or_zero(expr).alias(name)
        for name, expr in build_record_contributions(rules).items()
    ]
    layers = {
        "bronze": bronze.withColumn("pii_flag", flag("pii_flag")),
        "silver": silver,
    }
    return _union_with_labels(
        "layer", {name: df.agg(*sums) for name, df in layers.items()}
    ).select(
        "layer",
        F.col("total_columns").alias("total_rows"),
        tallied_score(rules).alias("avg_completeness_pct"),
        *FLAG_COUNTS,
    )


def compute_score_distribution(
    silver: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Count columns by completeness score."""
    return (
        with_completeness(silver, rules)
        .groupBy("tier2_filled_count", "row_completeness_pct")
        .agg(F.count("*").alias("column_count"))
    )


def find_unparsed_values(bronze: DataFrame) -> DataFrame:
    """Find the non-blank flag and count values that parse to null, with their frequency."""
    unparsed_cols = (
        F.when(parse(field).isNull() & (F.trim(field) != ""), F.col(field)).alias(field)
        for field, parse in TYPED_FIELDS.items()
    )
    return (
        bronze.select(*unparsed_cols)
        .unpivot([], list(TYPED_FIELDS), "field_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_key_collisions(tables: DataFrame) -> DataFrame:
    """Find the tables whose key collides with that of another combination of names.

    A key has at most one variant per way of splitting it on dots, so window partitions are small.
    """
    variant_count = F.expr(f"count(*) OVER (PARTITION BY {TABLE_KEY})").alias(
        "variant_count"
    )
    return tables.select(*TABLE_IDENTITY, "total_columns", variant_count).filter(
        "variant_count > 1"
    )
