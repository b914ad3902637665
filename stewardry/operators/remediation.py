"""Prioritize catalog remediation and suggest missing values from existing metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions.cleaning import is_given, logical_table_key
from stewardry.functions.rounding import ceil_to_hundredths, integer_divide
from stewardry.functions.scoring import filled_count, missing_fields, unlabeled_pii
from stewardry.operators.gold import (
    aggregate_by_table,
    score_tables,
    tallies,
    with_table_score,
)
from stewardry.operators.grouping import get_mode_per_key
from stewardry.operators.skew import join_lookup
from stewardry.rules import OFFICIAL_RULES, PLACEHOLDERS, Rules
from stewardry.schema import COLUMN_KEY, TABLE_IDENTITY, TABLE_KEY, TABLE_NAMES

_SCHEMA_IDENTITY = ["system_name", "database_name", "schema_name"]


def compute_uplift_effort(
    silver_df: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Compute the minimum number of values each table below High must fill to reach the next tier."""
    tables_df = with_table_score(aggregate_by_table(silver_df, *tallies(rules)), rules)
    is_next_tier_medium = (F.col("maturity_tier") == "Low") & F.lit(
        rules.medium_min < rules.high_min
    )
    target_score = F.when(
        is_next_tier_medium, ceil_to_hundredths(rules.medium_min)
    ).otherwise(ceil_to_hundredths(rules.high_min))
    # Scores are rounded half up, so a score 0.005 below the target still reaches it.
    total_values = F.col("total_columns") * len(rules.scored_fields)
    required_values = integer_divide(
        (target_score * 2 - 1) * total_values + 19_999, F.lit(20_000)
    )
    return tables_df.filter("maturity_tier != 'High'").select(
        *TABLE_IDENTITY,
        "maturity_tier",
        F.when(is_next_tier_medium, "Medium").otherwise("High").alias("next_tier"),
        (total_values - F.col("filled_values")).alias("missing_values"),
        (required_values - F.col("filled_values")).alias("values_to_fill"),
    )


def find_critical_gaps(
    silver_df: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Return business-critical columns missing a scored field, with their table's maturity tier."""
    tiers_df = score_tables(silver_df, rules).select(*TABLE_NAMES, "maturity_tier")
    gaps_df = silver_df.filter(
        F.col("critical_data_element_flag")
        & (filled_count(rules) < len(rules.scored_fields))
    ).select(
        *COLUMN_KEY,
        *TABLE_IDENTITY,
        "column_name",
        missing_fields(rules).alias("missing_fields"),
        unlabeled_pii().alias("pii_non_compliant"),
    )
    return join_lookup(gaps_df, tiers_df, TABLE_NAMES, COLUMN_KEY).drop(*TABLE_NAMES)


def suggest_database_names(silver_df: DataFrame) -> DataFrame:
    """Suggest missing database names using the most frequent name for each `database_id`."""
    is_name_missing = F.isnull("database_name")
    has_valid_name = is_given("database_name") & (
        F.col("database_name") != PLACEHOLDERS["database_name"]
    )
    names_df = get_mode_per_key(
        silver_df.filter(has_valid_name & is_given("database_id")),
        ["database_id"],
        "database_name",
    )
    missing_name_df = silver_df.filter(is_name_missing).drop("database_name")
    return join_lookup(missing_name_df, names_df, ["database_id"], COLUMN_KEY).select(
        *COLUMN_KEY,
        "database_id",
        TABLE_KEY,
        F.col("database_name").alias("proposed_database_name"),
        F.zeroifnull("support_count").alias("support_count"),
        F.when(~is_name_missing, logical_table_key()).alias("repaired_key"),
    )


def steward_suggestions(columns_df: DataFrame) -> DataFrame:
    """Suggest the table's most frequent steward per unowned column, falling back to the schema's."""

    def get_most_frequent_steward(
        df: DataFrame, keys: list[str], basis: str
    ) -> DataFrame:
        suggestion = F.struct(
            "data_steward", F.lit(basis).alias("basis"), "support_count"
        )
        return get_mode_per_key(df, keys, "data_steward").select(
            *keys, suggestion.alias(f"by_{basis}")
        )

    has_system, has_database, has_schema = map(is_given, _SCHEMA_IDENTITY)
    table_stewards_df = get_most_frequent_steward(columns_df, [TABLE_KEY], "table")
    schema_stewards_df = get_most_frequent_steward(
        columns_df.filter(has_system & has_database & has_schema),
        _SCHEMA_IDENTITY,
        "schema",
    )
    unowned_df = columns_df.filter("data_steward IS NULL").select(
        *COLUMN_KEY, TABLE_KEY, *_SCHEMA_IDENTITY
    )
    table_candidates_df = join_lookup(
        unowned_df, table_stewards_df, [TABLE_KEY], COLUMN_KEY
    )
    candidates_df = join_lookup(
        table_candidates_df,
        schema_stewards_df,
        _SCHEMA_IDENTITY,
        COLUMN_KEY,
        probe=unowned_df,
    )
    suggestion = F.coalesce("by_table", "by_schema")
    return candidates_df.select(
        *COLUMN_KEY,
        TABLE_KEY,
        suggestion["data_steward"].alias("suggested_steward"),
        F.coalesce(suggestion["basis"], F.lit("none")).alias("basis"),
        F.zeroifnull(suggestion["support_count"]).alias("support_count"),
    )
