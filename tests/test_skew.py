"""Skew-aware operators must match their built-in equivalents and spread hot keys over partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stewardry.functions.windows import Lead, LastNonNull, Lag, RunningCount
from stewardry.operators.ordering import (
    with_global_position,
    partition_if_skewed,
    apply_window_functions,
)
from stewardry.operators.skew import join_lookup
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return 600 rows, two thirds of which share one hot key; some values are null."""
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, id % 40, 20) AS key", "id", "nullif(hash(id) % 4, 0) AS value"
    )


def count_matching_partitions(df, predicate):
    rows_with_partition_id = df.withColumn("task", F.spark_partition_id()).collect()
    return len({row.task for row in rows_with_partition_id if predicate(row)})


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    rows = rows.withColumn("key", F.nullif("key", F.lit(20)))
    lookup = spark.createDataFrame(
        [(None, "a"), (None, "b"), (3, "c"), (99, "d")], "key long, name string"
    )
    joined = join_lookup(rows, lookup, ["key"], ["id"], how)
    expected = rows.join(lookup, rows.key.eqNullSafe(lookup.key), how).drop(lookup.key)
    assert_same_rows(joined, expected)
    assert count_matching_partitions(joined, lambda row: row.key is None) == 4


def test_global_position_matches_row_number(rows):
    order = [F.desc("value"), "id"]
    expected = rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )
    assert_same_rows(with_global_position(rows, order), expected)


@pytest.mark.parametrize("kept", ["true", "id < 50 OR id > 550"])
def test_sliced_window_functions_match_single_window_per_key(rows, kept):
    value = F.col("value")
    sparse_value = F.when(F.col("id") % 197 == 1, F.hash("id"))
    sliced = partition_if_skewed(rows, ["key"], ["id"])
    assert sliced.filter("key = 20").select("_slice").distinct().count() > 2
    actual = apply_window_functions(
        sliced.filter(kept),
        ["key"],
        ["id"],
        before=Lag(value),
        after=Lead(value),
        positives=RunningCount(value > 0),
        last_seen=LastNonNull(sparse_value),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = rows.filter(kept).withColumns(
        {
            "before": F.lag(value).over(window),
            "after": F.lead(value).over(window),
            "positives": F.count_if(value > 0).over(window),
            "last_seen": F.last(sparse_value, ignorenulls=True).over(window),
        }
    )
    assert_same_rows(actual.select(*expected.columns), expected)
