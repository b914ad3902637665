"""Reports for the governance team: scorecards, rule tuning, conflicts and remediation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import (
    conflicts,
    estimates,
    locations,
    remediation,
    scorecards,
    tuning,
)
from stewardry.plans.layers import open_layers
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import COLUMN_KEY, TABLE_IDENTITY
from stewardry.sources.tables import read_table


def hierarchy_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KPIs for the whole catalog and for each system, database and schema."""
    return scorecards.summarize_by_hierarchy(open_layers(spark, folder).table_scores)


def steward_scorecard(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Summarize each steward's workload, completeness and open violations."""
    return scorecards.summarize_by_steward(open_layers(spark, folder).silver, rules)


def domain_scorecard(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Compare governance metrics across the business domains that tables are tagged with."""
    return scorecards.summarize_by_domain(open_layers(spark, folder).silver, rules)


def missing_field_patterns(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Count the combinations of missing governance fields in each system."""
    return scorecards.count_missing_field_patterns(
        open_layers(spark, folder).silver, rules
    )


def invalid_record_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each table's reported invalid record rate and flag impossible counts."""
    return scorecards.compute_invalid_record_rates(open_layers(spark, folder).silver)


def rule_set_maturity(
    spark: SparkSession,
    folder: str,
    source_dir: str | None = None,
    rules: Rules = OFFICIAL_RULES,
) -> DataFrame:
    """Count tables per tier under each of the `rule_sets`, and how many would change tier."""
    rule_sets = read_table(spark, source_dir or folder, "rule_sets")
    return tuning.rescore(open_layers(spark, folder).silver, rule_sets, rules)


def maturity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tier distribution of tables under alternative thresholds."""
    return tuning.sweep_thresholds(open_layers(spark, folder).table_scores)


def maturity_threshold_fit(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Fit tier thresholds to the observed table scores."""
    return tuning.fit_thresholds(open_layers(spark, folder, rules).table_scores, rules)


def tier_uplift_effort(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Count the missing values that must be filled for each table to reach the next tier."""
    return remediation.compute_uplift_effort(open_layers(spark, folder).silver, rules)


def critical_element_gaps(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Find business-critical columns with governance gaps, which a high table tier may hide."""
    return remediation.find_critical_gaps(open_layers(spark, folder).silver, rules)


def unknown_database_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a database name and corrected key for each record with no database name."""
    layers = open_layers(spark, folder)
    records = layers.silver_for_reuse(*COLUMN_KEY, *TABLE_IDENTITY, "database_id")
    return remediation.suggest_database_names(records)


def steward_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a steward for each unowned column from its table, falling back to its schema."""
    layers = open_layers(spark, folder)
    records = layers.silver_for_reuse(*COLUMN_KEY, *TABLE_IDENTITY, "data_steward")
    return remediation.steward_suggestions(records)


def table_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables with conflicting attribute values. The profile shows only one of the values."""
    return conflicts.find_attribute_conflicts(open_layers(spark, folder).silver)


def hierarchy_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find system, database and schema ids with multiple names, which split them in rollups."""
    return conflicts.find_id_conflicts(open_layers(spark, folder).silver)


def term_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find glossary terms whose columns are classified or flagged inconsistently."""
    return conflicts.find_term_conflicts(open_layers(spark, folder).silver)


def peer_structure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose column count differs from that of other tables with the same name."""
    return conflicts.find_peer_outliers(open_layers(spark, folder).table_summary)


def identical_table_layouts(
    spark: SparkSession, folder: str, min_names: int = 3
) -> DataFrame:
    """Find tables with identical column names: likely copies that can share documentation."""
    return conflicts.find_identical_layouts(
        open_layers(spark, folder).silver, min_names
    )


def table_alias_clusters(
    spark: SparkSession, folder: str, placeholder: str = locations.UNASSIGNED_LOCATION
) -> DataFrame:
    """Cluster keys by shared storage location to find tables split by moves or missing names."""
    return locations.find_alias_clusters(open_layers(spark, folder).silver, placeholder)


def nearest_stewarded_table(
    spark: SparkSession, folder: str, placeholder: str = locations.UNASSIGNED_LOCATION
) -> DataFrame:
    """Find the nearest stewarded table for each unowned table via shared storage locations."""
    return locations.find_nearest_stewarded_tables(
        open_layers(spark, folder).silver, placeholder
    )


def approx_catalog_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the raw extract's cardinalities per system, before deduplication."""
    return estimates.estimate_catalog_cardinalities(open_layers(spark, folder).bronze)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate table score and column count percentiles per system, to guide threshold tuning."""
    return estimates.estimate_score_quantiles(open_layers(spark, folder).table_scores)


def approx_frequent_pii_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent unlabeled PII column names, where one rule has the most impact."""
    return estimates.find_frequent_pii_gaps(open_layers(spark, folder).column_detail)


def approx_changed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct count of edited tables per day, per trailing week and cumulatively."""
    return estimates.estimate_changed_tables(
        read_table(spark, source_dir, "metadata_updates")
    )
