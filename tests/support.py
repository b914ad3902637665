"""Test helpers for comparing results and running reference SQL."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from stewardry.definitions import build_definition_sql
from stewardry.operators.lookup import BROADCAST_SETTING
from stewardry.operators.skew import HOT_KEY_SETTING
from stewardry.sources.stored_table import Table

# Force small inputs through the large-data code paths, with a non-UTC session time zone.
CLUSTER_SETTINGS = {
    HOT_KEY_SETTING: "5",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(source_dir, statement):
    """Run a DuckDB statement on the Parquet tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(source_dir, job_name):
    """Run a job's reference SQL on the tables in `source_dir`."""
    return run_sql(source_dir, build_definition_sql(job_name))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of dicts with timezone-aware timestamps."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        Counter(
            tuple(row.items())
            for row in (result if isinstance(result, list) else collect_rows(result))
        )
        for result in (actual, expected)
    )
    assert actual == expected, {
        "unexpected": [dict(row) for row in actual - expected][:2],
        "missing": [dict(row) for row in expected - actual][:2],
    }


def get_physical_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_shuffle_metrics(node, metric):
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node.schema().catalogString(), node.metrics().apply(metric).value()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffle_metrics(node.executedPlan(), metric)
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_shuffle_metrics(node.plan(), metric)
    for i in range(node.children().size()):
        yield from _iter_shuffle_metrics(node.children().apply(i), metric)


def measure_shuffle_bytes(job):
    """Run a job and return its total uncompressed shuffle size in bytes."""
    _, shuffles = _collect_shuffle_metrics(job, "dataSize")
    return sum(size for _, size in shuffles)


def measure_max_shuffle_rows(job, field):
    """Run a job and return its result and the maximum row count of any shuffle containing `field`."""
    result_df, shuffles = _collect_shuffle_metrics(job, "shuffleRecordsWritten")
    return result_df, max(count for schema, count in shuffles if f"{field}:" in schema)


def _collect_shuffle_metrics(job, metric):
    original_write = DataFrameWriter.parquet
    shuffles = []

    def record_metrics(df):
        df.collect()
        shuffles.extend(
            list(_iter_shuffle_metrics(df._jdf.queryExecution().executedPlan(), metric))
        )

    def record_metrics_and_write(writer, *args):
        record_metrics(writer._df)
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_metrics_and_write):
        result_df = job()
    record_metrics(result_df)
    return result_df, shuffles


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(table_name, after_write=False, skip=0):
    """Simulate a crash on a write to `table_name`, after `skip` successful writes to that table."""
    original_write, seen_writes = Table._write, []

    def write_or_crash(table, *args):
        should_crash = table.name == table_name and len(seen_writes) == skip
        if table.name == table_name:
            seen_writes.append(table)
        if after_write or not should_crash:
            original_write(table, *args)
        if should_crash:
            raise SimulatedCrash(f"stopped at {table_name}")

    with patch.object(Table, "_write", write_or_crash), pytest.raises(
        Exception, match="stopped at"
    ):
        yield
