"""Intermediate tables in the cluster's shared checkpoint folder.

Unlike cached blocks, these tables truncate lineage and survive executor loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stewardry.sources import folders

# Paths of the tables written by `materialize` in the current `temporary_scratch` block.
_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. In local mode, fall back to the session's temporary folder."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return SparkFiles.getRootDirectory()


def _get_application_folder(spark: SparkSession) -> str:
    return f"stewardry-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path. An application's paths share a parent so that they expire together."""
    return folders.join_path(
        _get_checkpoint_folder(spark), _get_application_folder(spark), uuid.uuid4().hex
    )


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether the path is under one generated by `new_scratch_path`."""
    return f"/{_get_application_folder(spark)}/" in path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame, then aggregate metrics computed in the same pass."""
    observation = Observation()
    metrics_by_name = {
        f"measure_{index}": metric for index, metric in enumerate(metrics)
    }
    materialized_df = materialize(
        rows.observe(
            observation,
            *(metric.alias(name) for name, metric in metrics_by_name.items()),
        )
    )
    metric_values = observation.get
    return materialized_df, *(metric_values[name] for name in metrics_by_name)


def materialize_counting(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    return materialize_with_metrics(rows, F.count("*"))


@contextmanager
def temporary_scratch(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete the tables materialized in this block on exit; they must not be read afterwards.

    With `keep_last`, the last table is kept as the result and the enclosing block takes ownership.
    """
    outer_paths = _scratch_tables.get([])
    created_paths = []
    token = _scratch_tables.set(created_paths)
    try:
        yield
        if keep_last:
            outer_paths.append(created_paths.pop())
    finally:
        _scratch_tables.reset(token)
        for path in created_paths:
            fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows that feed several writes. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
