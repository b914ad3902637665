"""Row numbering and ordered window functions that avoid processing a large group in one task.

Rows are range-partitioned into consecutive slices that are processed independently. State shared
between slices comes from a summary of at most two rows per slice, so its size is bounded by the
number of shuffle partitions. Slices are materialized first because range boundaries are sampled,
and every later pass and retry must see the same boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.windows import SlicedWindowFunction
from stewardry.operators.skew import find_hot_keys
from stewardry.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a 1-based global row number, `position`, using the total ordering `order_by`."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(id_cols))
    preceding_window = Window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    offsets_df = (
        partitioned_df.groupBy(_SLICE_COLUMN)
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .select(
            _SLICE_COLUMN, (preceding_count + 1 - F.col("first_id")).alias("_shift")
        )
    )
    position = (F.col("_id") + F.col("_shift")).alias("position")
    return partitioned_df.join(F.broadcast(offsets_df), _SLICE_COLUMN).select(
        position, *df.columns
    )


def partition_if_skewed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Range-partition `df` into slices for `apply_window_functions` if it has any hot keys.

    `probe` is an optional, cheaper DataFrame with similar key frequencies, used to detect skew.
    """
    if find_hot_keys(df if probe is None else probe, keys).isEmpty():
        return df
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Add a column per window function, partitioned by `keys` and ordered by `order_by`.

    Keys must be non-null and the ordering must be total. `df` comes from `partition_if_skewed`
    and may since have been filtered or passed through this function.
    """
    if _SLICE_COLUMN not in df.columns:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: func.within(key_window) for name, func in functions.items()}
        )

    partition_cols = [_SLICE_COLUMN, *keys]
    sort_key = F.struct(*order_by)
    summaries_df = df.groupBy(*partition_cols).agg(
        *(func.summary(sort_key).alias(name) for name, func in functions.items())
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carry_cols = (
        func.carry(F.col(name), cross_slice_window).alias(name)
        for name, func in functions.items()
    )
    carry_df = _get_boundary_rows(summaries_df, keys).select(
        *partition_cols, F.struct(*carry_cols).alias("_carry")
    )

    carry = F.col("_carry")
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    result_cols = {
        name: func.across(carry[name], slice_window) for name, func in functions.items()
    }
    return (
        df.join(F.broadcast(carry_df), partition_cols, "left")
        .withColumns(result_cols)
        .drop("_carry")
    )


def _get_boundary_rows(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows for each slice's first and last key, the only keys that can span slices.

    Expects one input row per slice and key.
    """
    row = F.struct(*summaries_df.columns)
    key = F.struct(*keys)
    boundary_rows = F.array_distinct(F.array(F.min_by(row, key), F.max_by(row, key)))
    return (
        summaries_df.groupBy(_SLICE_COLUMN)
        .agg(boundary_rows.alias("ends"))
        .select(F.inline("ends"))
    )
