"""Lookup tables that are broadcast only when their measured size is within a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stewardry.operators.skew import join_lookup
from stewardry.sources.scratch import materialize_with_metrics

BROADCAST_SETTING = "spark.stewardry.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    payload_bytes = F.lit(0)
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value) + 8
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        header_bytes = F.lit(16).cast("long")
        payload_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + 8


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per key, whose size determines the join strategy."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        size_expr = F.sum(_estimate_size_bytes(F.struct(*df.columns), df.schema))
        materialized_df, total_bytes = materialize_with_metrics(df, size_expr)
        return cls(materialized_df, total_bytes or 0)

    def select(self, *columns: Column | str) -> LookupTable:
        """Select a subset of columns, keeping the original size as an upper bound."""
        return LookupTable(self.rows.select(*columns), self.size)

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Null-safe join to `df`: broadcast this table if small, else salt hot keys by `salt_cols`."""
        if self.size <= get_broadcast_threshold(df.sparkSession):
            return join_null_safe(df, F.broadcast(self.rows), keys, how)
        return join_lookup(df, self.rows, keys, salt_cols, how)
