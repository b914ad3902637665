"""Per-key selection helpers that reduce each group before the shuffle to tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.aggregates import max_by_weight


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each task
    sends at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_min_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the `fields` of each key's minimum row, compared lexicographically with nulls first.

    This is faster than `get_first_per_key` when all fields are part of the ordering, because
    rows are compared with a running minimum instead of being sorted within each key.
    """
    # Reading the keys from the struct makes Spark build it once, up front. It is then copied as
    # one block of bytes rather than field by field at every step.
    packed_df = df.selectExpr(f"struct({', '.join((*fields, *keys))}) AS row")
    min_df = packed_df.groupBy(*(f"row.{key}" for key in keys)).agg(
        F.min("row").alias("row")
    )
    return min_df.selectExpr(*(f"row.{field}" for field in fields), *keys)


def get_mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the most frequent non-null `value_col` per key, with its `support_count`.

    Ties resolve to the smallest value. For pre-aggregated input, `weight` names the count column.
    """
    count = F.sum(weight) if weight else F.count("*")
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count.alias("count"))
    )
    return counts_df.groupBy(*keys).agg(
        max_by_weight(value_col, "count").alias(value_col),
        F.max("count").alias("support_count"),
    )


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(*keys).toDF(*(f"_other_{key}" for key in keys))
    return left_df.join(
        right_keys_df, [F.equal_null(key, f"_other_{key}") for key in keys], how
    )


def semi_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left_df` whose unique key is in `right_df`, using null-safe equality."""
    return _join_on_keys(left_df, right_df, keys, "left_semi")


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left_df` whose unique key is not in `right_df`, using null-safe equality."""
    return _join_on_keys(left_df, right_df, keys, "left_anti")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
