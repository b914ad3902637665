"""Bucketed Parquet directories, which Spark can join on the bucket key without a shuffle.

Spark reads bucketing metadata from its catalog, so a directory is temporarily registered as an
external table while writing it or planning a scan. Dropping the table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

BUCKET_BYTES = 64 << 20


def estimate_bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count from the DataFrame's estimated size.

    The count evenly divides the number of shuffle partitions, so each task of a shuffle on the same
    key writes to a single bucket.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return next(
        (
            n
            for n in range(1, num_partitions)
            if num_partitions % n == 0 and n * BUCKET_BYTES >= size_bytes
        ),
        num_partitions,
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"stewardry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key: Sequence[str],
    count: int,
) -> None:
    """Write Parquet to a new directory, bucketed by `key` into `count` buckets."""
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(count, *key).saveAsTable(table_name, "parquet", path=path)


def read(
    spark: SparkSession, schema: StructType, path: str, key: Sequence[str], count: int
) -> DataFrame:
    """Read a bucketed Parquet directory with a bucket-aware scan."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(key)}) INTO {count} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
