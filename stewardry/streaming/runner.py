"""Run a streaming query that writes to a warehouse with exactly-once semantics.

Progress is checkpointed inside the warehouse. On restart, Spark replays the unfinished batch
under the same label, and tables that have already committed that label skip it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stewardry.sources import folders
from stewardry.sources.scratch import temporary_scratch
from stewardry.sources.stored_table import Table
from stewardry.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size. Without an `interval`, a stream processes available data and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    handler: BatchHandler,
    config: Pace = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its label to `handler` until the stream ends or fails."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint never reuses an old label.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch(batch.sparkSession):
            handler(batch, f"{query_id}.{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            folders.join_path(warehouse.path, "checkpoints", checkpoint_name),
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stateful_sink(
    table: Table, write_fn: Callable[[Table, DataFrame, str], None]
) -> BatchHandler:
    """Return an idempotent batch handler that writes a stateful stream's output to `table`."""

    def write_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            # Spark commits a batch's state only if the batch is computed, even in a replay.
            batch.write.format("noop").mode("append").save()
        else:
            write_fn(table, batch, label)

    return write_batch


def read_or_empty(table: Table, schema: StructType | str) -> DataFrame:
    """Read the table, or return an empty DataFrame if no batch has written it yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)
