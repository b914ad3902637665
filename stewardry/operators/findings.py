"""Standard governance queries over the Gold table summary and column detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import (
    max_by_weight,
    tier_counts,
    sum_or_zero,
    sum_columns,
)
from stewardry.functions.cleaning import is_given, optional_text
from stewardry.functions.rounding import mean_table_score, percentage
from stewardry.operators.dashboard import compute_compliance_pct
from stewardry.operators.grouping import get_first_per_key
from stewardry.operators.skew import join_lookup
from stewardry.rules import FLAG_COUNTS, REMEDIES
from stewardry.schema import COLUMN_KEY, TABLE_IDENTITY, TABLE_KEY


def find_non_compliant_tables(tables_df: DataFrame) -> DataFrame:
    """Return tables that violate any rule, with the number of violated rules in `rules_broken`."""
    rules_broken = sum(
        (F.col(count_col) > 0).cast("int") for count_col in FLAG_COUNTS
    ).alias("rules_broken")
    counts_df = tables_df.select(
        *TABLE_IDENTITY, "total_columns", *FLAG_COUNTS, rules_broken
    )
    return counts_df.filter("rules_broken > 0")


def build_remediation_findings(detail_df: DataFrame) -> DataFrame:
    """Build one finding per column and violated rule, with its rationale and recommended fix."""
    findings = [
        F.struct(
            F.col(flag).alias("is_broken"),
            F.lit(flag).alias("rule"),
            F.lit(remedy.why).alias("why"),
            F.lit(remedy.fix).alias("fix"),
        )
        for flag, remedy in REMEDIES.items()
    ]
    return (
        detail_df.select(
            *COLUMN_KEY, TABLE_KEY, "column_name", F.inline(F.array(*findings))
        )
        .filter("is_broken")
        .select(*COLUMN_KEY, "rule", TABLE_KEY, "column_name", "why", "fix")
    )


def compute_standard_answers(tables_df: DataFrame, table_name: str) -> DataFrame:
    """Compute the standard governance metrics as one row, in a single pass over the tables."""
    total_columns = sum_or_zero("total_columns")
    return tables_df.agg(
        F.count("*").alias("total_tables"),
        total_columns.alias("total_columns"),
        mean_table_score().alias("avg_completeness_pct"),
        *tier_counts(),
        sum_or_zero("pii_non_compliant_count").alias("pii_non_compliant_columns"),
        percentage(
            total_columns - sum_or_zero("unowned_count"), total_columns, 2
        ).alias("pct_owned"),
        max_by_weight(TABLE_KEY, "total_columns").alias("largest_table_key"),
        F.max("total_columns").alias("largest_table_columns"),
        F.count_if(F.col("table_name") == table_name).alias("named_tables"),
    )


def compute_ownership_metrics(tables_df: DataFrame) -> DataFrame:
    """Compute the official column ownership rate and the share of tables with no unowned column."""
    fully_owned_count = F.col("fully_owned_tables")
    return tables_df.agg(
        *sum_columns("total_columns", "unowned_count"),
        F.count("*").alias("total_tables"),
        F.count_if(F.col("unowned_count") == 0).alias("fully_owned_tables"),
    ).select(
        "total_columns",
        (F.col("total_columns") - F.col("unowned_count")).alias("owned_columns"),
        compute_compliance_pct("unowned_count", 2).alias("column_owned_pct"),
        "total_tables",
        fully_owned_count,
        (F.col("total_tables") - fully_owned_count).alias("tables_with_unowned"),
        percentage(fully_owned_count, F.col("total_tables")).alias("fully_owned_pct"),
    )


def count_tables_per_name(tables_df: DataFrame) -> DataFrame:
    """Count tables and aggregate their metrics by table name."""
    return tables_df.groupBy("table_name").agg(
        F.count("*").alias("table_count"),
        *sum_columns("total_columns", "pii_non_compliant_count"),
        mean_table_score().alias("avg_completeness_pct"),
    )


def find_candidates_for_name(tables_df: DataFrame, table_name: str) -> DataFrame:
    """Return all table keys that match an unqualified table name."""
    candidates_df = (
        tables_df.filter(F.col("table_name") == table_name)
        .groupBy(TABLE_KEY)
        .agg(F.sum("total_columns").alias("total_columns"))
    )
    return candidates_df.withColumn(
        "candidate_count", candidates_df.agg(F.count("total_columns")).scalar()
    )


def resolve_lookups(tables_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Match each `table_ref` to a table key, falling back to all tables with that name.

    Matches are pre-aggregated per key and name, so common names do not cause join fan-out.
    """
    metrics = ("total_columns", "pii_non_compliant_count", "unowned_count")
    refs_by_type = F.create_map(F.lit("key"), TABLE_KEY, F.lit("name"), "table_name")
    matches_df = (
        tables_df.select(
            F.explode(refs_by_type).alias("match_type", "table_ref"),
            TABLE_KEY,
            *metrics,
        )
        .filter(is_given("table_ref"))
        .groupBy("table_ref", "match_type", TABLE_KEY)
        .agg(*sum_columns(*metrics))
        .groupBy("table_ref", "match_type")
        .agg(
            F.count("*").alias("candidate_count"),
            F.min(TABLE_KEY).alias("key"),
            *sum_columns(*metrics),
        )
    )
    match_priority = [F.col("match_type") != "key"]
    best_matches_df = get_first_per_key(matches_df, ["table_ref"], match_priority)
    requests_df = lookups_df.select(
        "lookup_id", optional_text("table_ref").alias("table_ref")
    )
    return join_lookup(
        requests_df, best_matches_df, ["table_ref"], ["lookup_id"]
    ).select(
        "lookup_id",
        F.coalesce("match_type", F.lit("none")).alias("match_type"),
        F.zeroifnull("candidate_count").alias("candidate_count"),
        F.when(F.col("candidate_count") == 1, F.col("key")).alias("resolved_key"),
        *(F.zeroifnull(metric).alias(metric) for metric in metrics),
    )


def find_duplicate_column_names(detail_df: DataFrame) -> DataFrame:
    """Return column names duplicated within a table, with their min and max completeness."""
    return (
        detail_df.filter(is_given("column_name"))
        .groupBy(TABLE_KEY, "column_name")
        .agg(
            F.count("*").alias("record_count"),
            F.min("row_completeness_pct").alias("min_completeness_pct"),
            F.max("row_completeness_pct").alias("max_completeness_pct"),
        )
        .filter("record_count > 1")
    )


def summarize_unknown_databases(tables_df: DataFrame) -> DataFrame:
    """Return one row with the counts and percentages of tables and columns missing a database."""
    is_database_missing = F.isnull("database_name")
    table_count = F.count_if(is_database_missing)
    column_count = sum_or_zero(F.when(is_database_missing, F.col("total_columns")))
    return tables_df.agg(
        table_count.alias("table_count"),
        column_count.alias("column_count"),
        percentage(table_count, F.count("*")).alias("table_pct"),
        percentage(column_count, F.sum("total_columns")).alias("column_pct"),
    )
