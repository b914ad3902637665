"""Silver-to-Gold transformations: column scores and flags, rolled up by table and database."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import tier_counts
from stewardry.functions.cleaning import logical_table_key, or_placeholder
from stewardry.functions.rounding import mean_table_score, percentage
from stewardry.functions.scoring import (
    filled_count,
    maturity_tier,
    mean_row_score,
    row_score,
    violation_conditions,
)
from stewardry.operators.silver import STRUCTURE_FIELDS
from stewardry.operators.table_names import (
    AMBIGUOUS_NAMES_COLUMN,
    odd_names,
    restore_table_names,
)
from stewardry.rules import FLAG_COUNTS, FLAGS, OFFICIAL_RULES, Rules
from stewardry.schema import TABLE_IDENTITY, TABLE_KEY, TABLE_NAMES

# Output columns of the Gold column detail table.
DETAIL_FIELDS = (
    "column_id",
    "column_name",
    "table_id",
    *TABLE_IDENTITY,
    "pii_flag",
    "critical_data_element_flag",
    "security_classification",
    "data_steward",
    "certification_level",
    "row_completeness_pct",
    *FLAGS,
)

# Metrics reported for a scored group of columns.
SCORE_FIELDS = (
    "table_completeness_pct",
    "total_columns",
    *FLAG_COUNTS,
    "maturity_tier",
)

# Additive inputs to those metrics. They can be summed across groups and decremented on retraction.
ADDITIVE_FIELDS = ("filled_values", "total_columns", *FLAG_COUNTS)


def with_completeness(df: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Add `tier2_filled_count` and `row_completeness_pct`."""
    return df.withColumn("tier2_filled_count", filled_count(rules)).withColumn(
        "row_completeness_pct", row_score(F.col("tier2_filled_count"), rules)
    )


def with_flags(df: DataFrame) -> DataFrame:
    """Add the `pii_non_compliant`, `unowned` and `uncertified` violation flags."""
    return df.withColumns(violation_conditions())


def with_tier(
    tables_df: DataFrame,
    rules: Rules = OFFICIAL_RULES,
    score_col: str = "table_completeness_pct",
) -> DataFrame:
    """Add `maturity_tier` based on `score_col`."""
    tier = maturity_tier(F.col(score_col), rules.high_min, rules.medium_min)
    return tables_df.withColumn("maturity_tier", tier)


def column_detail(silver_df: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Build the Gold column detail table without a shuffle."""
    return with_flags(with_completeness(silver_df, rules)).select(*DETAIL_FIELDS)


def build_record_contributions(rules: Rules = OFFICIAL_RULES) -> dict[str, Column]:
    """Build expressions for a record's contribution to each additive measure."""
    violation_flags = (
        violation.cast("int") for violation in violation_conditions().values()
    )
    return dict(zip(ADDITIVE_FIELDS, (filled_count(rules), F.lit(1), *violation_flags)))


@cache
def tallies(
    rules: Rules = OFFICIAL_RULES, sign: str | None = None
) -> tuple[Column, ...]:
    """Build a sum for each additive measure, subtracting records whose `sign` column is -1."""
    return tuple(
        F.sum(value * F.col(sign) if sign else value).alias(name)
        for name, value in build_record_contributions(rules).items()
    )


@cache
def tallied_score(rules: Rules = OFFICIAL_RULES) -> Column:
    """Compute a group's completeness from its additive measures, rounded to two decimals."""
    return mean_row_score(F.col("filled_values"), F.col("total_columns"), rules)


def with_table_score(totals_df: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Add score and tier to aggregated measures. The tier uses the rounded score shown to users."""
    return with_tier(
        totals_df.withColumn("table_completeness_pct", tallied_score(rules)), rules
    )


def aggregate_by_table(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by logical table, deriving the key from the names afterward to shuffle less."""
    tables_df = df.groupBy(*TABLE_NAMES).agg(*measures)
    return tables_df.select(logical_table_key().alias(TABLE_KEY), "*")


def score_tables(silver_df: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Compute the completeness score, violation counts and maturity tier per logical table."""
    keyed_df = silver_df.withColumn(TABLE_KEY, logical_table_key()).withColumn(
        AMBIGUOUS_NAMES_COLUMN, odd_names()
    )
    tables_df = restore_table_names(
        keyed_df.groupBy(TABLE_KEY, AMBIGUOUS_NAMES_COLUMN).agg(*tallies(rules))
    )
    return with_table_score(tables_df, rules).select(*TABLE_IDENTITY, *SCORE_FIELDS)


def score_table_ids(silver_df: DataFrame, rules: Rules = OFFICIAL_RULES) -> DataFrame:
    """Compute score metrics per source `table_id`, which rarely covers a whole logical table."""
    scored_df = with_table_score(
        silver_df.groupBy("table_id").agg(*tallies(rules)), rules
    )
    return scored_df.select("table_id", *SCORE_FIELDS)


def table_summary(scores_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Build the Gold table summary by joining table scores to the profile's structural check."""
    keyed_df = scores_df.withColumn(AMBIGUOUS_NAMES_COLUMN, odd_names()).drop(
        *TABLE_NAMES
    )
    summary_df = keyed_df.join(
        profile_df.select(TABLE_KEY, *STRUCTURE_FIELDS), TABLE_KEY, "left"
    )
    return restore_table_names(summary_df).select(*scores_df.columns, *STRUCTURE_FIELDS)


def database_summary(summary_df: DataFrame) -> DataFrame:
    """Build the Gold database and schema rollup, weighting tables equally regardless of width."""
    table_count = F.count("*")
    compliant_count = F.count_if("is_structurally_compliant")
    return (
        summary_df.withColumn("database_name", or_placeholder("database_name"))
        .groupBy("database_name", "system_name", "schema_name")
        .agg(
            table_count.alias("total_tables"),
            F.sum("total_columns").alias("total_columns"),
            mean_table_score().alias("avg_completeness_pct"),
            F.sum("pii_non_compliant_count").alias("total_pii_noncompliant"),
            F.sum("unowned_count").alias("total_unowned_columns"),
            F.sum("uncertified_count").alias("total_uncertified_columns"),
            *tier_counts("{}_maturity_table_count"),
            percentage(compliant_count, table_count).alias(
                "pct_structurally_compliant"
            ),
        )
    )
