"""Reports that validate a load and the layers built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import gold, loads, silver, validation
from stewardry.plans.layers import open_layers, open_log
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import RECORD_FIELDS


def ingestion_history(spark: SparkSession, folder: str) -> DataFrame:
    """List loads, newest first, comparing each load's volume with the previous one."""
    return loads.build_load_history(open_log(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the latest logged count with Bronze and Silver, with reasons for dropped rows."""
    layers = open_layers(spark, folder)
    return validation.reconcile_layers(
        open_log(spark, folder), layers.bronze, layers.extracted_ids
    )


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records, columns and tables in the catalog."""
    layers = open_layers(spark, folder)
    return validation.count_table_rows(
        {
            "raw_metadata": layers.bronze,
            "silver_metadata_columns": layers.column_ids,
            "table_governance_summary": layers.table_scores,
        }
    )


def deduped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated raw records, for tracing cleaned Silver values to their source."""
    return silver.deduplicate_registrations(open_layers(spark, folder).bronze).select(
        *RECORD_FIELDS
    )


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns registered more than once and report whether their records differ."""
    return silver.find_duplicate_registrations(open_layers(spark, folder).bronze)


def standard_column_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard (most common) column count and the number of tables that have it."""
    return silver.compute_standard_width(open_layers(spark, folder).structure)


def structural_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's column count and whether it matches the standard."""
    return open_layers(spark, folder).structure


def table_id_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether `table_id` identifies a table or just maps one-to-one to `column_id`."""
    return validation.compute_id_cardinality(open_layers(spark, folder).column_ids)


def logical_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the number of logical tables, their column counts and their distinct names."""
    return validation.compute_table_stats(open_layers(spark, folder).table_scores)


def logical_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys shared by multiple tables, which get merged in the profile and the drill-down."""
    return validation.find_key_collisions(open_layers(spark, folder).table_scores)


def grain_comparison(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Compare size, completeness and tier distribution at table id and logical table grain."""
    layers = open_layers(spark, folder, rules)
    table_id_scores = gold.score_table_ids(layers.silver, rules)
    return validation.compare_grains(
        {"table_id": table_id_scores, "logical": layers.table_scores}
    )


def tier1_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and blank values in the structural fields, before and after cleaning."""
    layers = open_layers(spark, folder)
    stages = {"bronze": layers.bronze, "silver": layers.extracted_silver}
    return validation.check_structural_integrity(stages)


def tier2_missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each governance field's missing rate with its baseline."""
    return validation.compute_missing_rates(open_layers(spark, folder).silver)


def rule_counts_by_layer(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Evaluate the governance rules on Bronze and Silver to show the effect of cleaning."""
    layers = open_layers(spark, folder)
    return validation.compute_rule_counts(layers.bronze, layers.extracted_silver, rules)


def score_distribution(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Return the distribution of column scores."""
    return validation.compute_score_distribution(
        open_layers(spark, folder).silver, rules
    )


def unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find flags and counts that fail to parse. An unparsed PII flag may hide a violation."""
    return validation.find_unparsed_values(open_layers(spark, folder).bronze)
