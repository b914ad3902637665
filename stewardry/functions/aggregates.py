"""Aggregate expressions shared by the rollups and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.rules import FLAG_COUNTS, FLAGS, TIERS


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [sum_or_zero(name).alias(name) for name in names]


def array_sum(values: Column) -> Column:
    """Sum the elements of an integer array column within each row."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, value: acc + value)


def flag_counts() -> list[Column]:
    """Count the rows that violate each governance rule."""
    return [F.count_if(flag).alias(name) for flag, name in zip(FLAGS, FLAG_COUNTS)]


def tier_counts(alias_template: str = "{}_tables") -> list[Column]:
    """Count the rows in each maturity tier, formatting `alias_template` with the lowercase tier."""
    return [
        F.count_if(F.col("maturity_tier") == tier).alias(
            alias_template.format(tier.lower())
        )
        for tier in TIERS
    ]


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the greatest weight, breaking ties by the smallest value."""
    sort_key = F.struct(
        F.negative(weight_col).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.isnotnull(value_col), sort_key))["value"]
