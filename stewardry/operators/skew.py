"""Salted joins for skewed data, where one table, steward or location holds much of the catalog.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
typical lookup is an aggregate on the join key and does not qualify, so hot keys are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.stewardry.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Limits the broadcast size, at 16 bytes per key. A key outside the top 100,000 holds under
# 0.001% of the rows and is joined without salting.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 65_536


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `_key_hash` of each hot key and its number of salt buckets, `_salts`."""
    threshold = get_hot_key_threshold(df.sparkSession)
    salt_count = F.least(F.ceil(F.col("count") / threshold), F.lit(_MAX_SALTS))
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("_key_hash", salt_count.alias("_salts"))
    )


def get_max_group_size(df: DataFrame, *columns: str) -> int:
    """Return the largest group size in any one of the columns, as a bound for several joins."""
    hashes = F.array(*(F.xxhash64(F.lit(column), column) for column in columns))
    group_sizes = df.select(F.explode(hashes).alias("value")).groupBy("value").count()
    return group_sizes.agg(F.max("count")).first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    most_per_key: int | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup that has few rows per key, using null-safe key equality.

    Rows with a hot key are salted by a hash of `salt_cols`, which is deterministic across task
    retries, and only that key's lookup rows are replicated. Hot key detection takes an extra scan
    of `df`, or of a cheaper `probe` with the same keys. It is skipped if `most_per_key`, a known
    upper bound on the rows per key, shows that no key is hot.
    """
    join_cols = ["_key"]
    if most_per_key is None or most_per_key > get_hot_key_threshold(df.sparkSession):
        hot_keys = F.broadcast(find_hot_keys(df if probe is None else probe, keys))
        is_hot = F.xxhash64(*keys) == F.col("_key_hash")
        salt_count = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(*salt_cols), salt_count)
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        df, lookup = (
            side.join(hot_keys, is_hot, "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
            for side, salt in ((df, row_salt), (lookup, all_salts))
        )
        join_cols.append("_salt")
    join_key = F.struct(*keys)
    joined = df.withColumn("_key", join_key).join(
        lookup.withColumn("_key", join_key).drop(*keys), join_cols, how
    )
    return joined.drop(*join_cols)
