"""File ingestion jobs: inspect the landing folder, load it into Bronze, and publish Gold.

Jobs that write tables accept the options of `Build.start`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators import loads
from stewardry.plans.build import Build
from stewardry.schema import STREAMED_COLUMN
from stewardry.sources import landing, records
from stewardry.sources.scratch import cached, temporary_scratch
from stewardry.sources.stored_table import Table
from stewardry.sources.tables import table_path
from stewardry.sources.warehouse import Warehouse


def load_uploads(
    warehouse: Warehouse,
    files: DataFrame,
    parsed: DataFrame,
    label: str,
    streamed: bool = False,
) -> None:
    """Write accepted records to Bronze, quarantine rejected ones, and log per-file record counts.

    A streaming load appends to both tables; a batch load overwrites them.
    """
    write = Table.append if streamed else Table.overwrite
    with cached(parsed):
        write(warehouse.bronze, records.get_accepted_records(parsed), label)
        write(warehouse.rejected_uploads, records.get_rejected_records(parsed), label)
    counts = loads.count_records_per_file(files, warehouse.bronze.written_by(label))
    warehouse.log.append(
        loads.build_log_entries(counts).withColumn(STREAMED_COLUMN, F.lit(streamed)),
        label,
    )


def _ingest(
    spark: SparkSession, source_dir: str, formats: Sequence[str], **options
) -> Build:
    build = Build.start(spark, **options)
    files = landing.filter_by_format(landing.read_uploads(spark, source_dir), formats)
    with temporary_scratch(spark):
        parsed = landing.read_uploaded_records(spark, source_dir, formats)
        load_uploads(build.warehouse, files, parsed, build.run_id)
    return build


def bronze_ingest_workbooks(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Overwrite Bronze with the rows of all uploaded workbooks, quarantining unreadable ones."""
    return _ingest(spark, source_dir, ["xlsx"], **options).warehouse.bronze.read()


def bronze_ingest_csv(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Overwrite Bronze with all uploaded CSV records, quarantining malformed ones."""
    return _ingest(spark, source_dir, ["csv"], **options).warehouse.bronze.read()


def bronze_ingest_json(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Overwrite Bronze with all uploaded JSON Lines records, quarantining malformed ones."""
    return _ingest(spark, source_dir, ["jsonl"], **options).warehouse.bronze.read()


def landing_to_gold(
    spark: SparkSession, source_dir: str, target: str = "dev", **options
) -> DataFrame:
    """Load all uploads, deduplicate across them, publish Gold, and return the table summary."""
    build = _ingest(spark, source_dir, landing.FORMATS, target=target, **options)
    build.rebuild_and_publish()
    return build.warehouse.table_summary.read()


def source_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the uploads with their format and size, linking each duplicate to its original."""
    return loads.build_manifest(landing.read_uploads(spark, source_dir))


def bronze_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect schema drift by comparing workbook and CSV headers with the declared fields."""
    return loads.detect_header_drift(
        landing.read_headers(landing.read_uploads(spark, source_dir))
    )


def extract_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the extract's actual and declared schemas, and count each field's values."""
    return loads.profile_schema(
        spark.read.parquet(table_path(source_dir, "raw_metadata"))
    )
