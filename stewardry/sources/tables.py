"""Batch and streaming readers for the source tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardry.schema import SOURCE_SCHEMAS
from stewardry.sources import folders


def table_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table, which is a Parquet file or a folder of Parquet files."""
    return folders.join_path(source_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table. The schema is not inferred, so no job runs until an action is called."""
    return spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(
        table_path(source_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(
        folders.join_path(
            source_dir, folders.build_names_glob([f"{table_name}.parquet"])
        )
    )
