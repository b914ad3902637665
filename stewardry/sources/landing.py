"""List uploaded files in the landing folder and read their records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators.grouping import union_by_name
from stewardry.schema import BRONZE_SCHEMA, RECORD_FIELDS
from stewardry.sources import csv_files, folders, json_lines, workbooks
from stewardry.sources.records import Paths
from stewardry.sources.tables import read_table, stream_table

_READERS = {"xlsx": workbooks, "csv": csv_files, "jsonl": json_lines}
FORMATS = tuple(_READERS)

_LANDING = "landing_files"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _to_uploads(binary_files_df: DataFrame, payload_column: str) -> DataFrame:
    return binary_files_df.select(
        F.substring_index("path", "/", -1).alias("source_file"),
        F.col("modificationTime").alias("modified_at"),
        payload_column,
    )


def read_files(spark: SparkSession, path: Paths, glob_filter: str = "*") -> DataFrame:
    """Read the files matching `glob_filter` as `source_file`, `modified_at` and `content`."""
    return _to_uploads(
        spark.read.format("binaryFile").load(path, pathGlobFilter=glob_filter),
        "content",
    )


def read_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read uploads from the `landing_files` folder, falling back to the table of that name."""
    folder = folders.join_path(source_dir, _LANDING)
    if folders.exists(spark, folder):
        return read_files(spark, folder)
    return read_table(spark, source_dir, _LANDING)


def stream_uploads(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same files as `read_uploads` as they arrive.

    Files on disk have a `path` column instead of `content`, which may be too large for a row.
    """
    folder = folders.join_path(source_dir, _LANDING)
    if not folders.exists(spark, folder):
        return stream_table(spark, source_dir, _LANDING, files_per_batch)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_uploads(reader.load(folder), "path")


def infer_file_format() -> Column:
    """Infer the format from the file extension (case-insensitive), defaulting to `other`."""
    extension = F.regexp_extract("source_file", rf"(?i)\.({'|'.join(FORMATS)})\z", 1)
    return F.when(extension == "", "other").otherwise(F.lower(extension))


def filter_by_format(
    files_df: DataFrame, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Return only the files in the given formats."""
    return files_df.filter(infer_file_format().isin(*formats))


def read_records(files_df: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Read accepted and rejected records from all files in the given formats."""
    return union_by_name(
        [
            _READERS[fmt].read_records(filter_by_format(files_df, [fmt]))
            for fmt in formats
        ]
    )


def _read_path(
    spark: SparkSession, path: Paths, file_format: str, glob_filter: str = "*"
) -> DataFrame:
    """Read records from files on disk. Only workbooks have to be loaded as whole files."""
    if file_format == "xlsx":
        return workbooks.read_records(read_files(spark, path, glob_filter))
    return _READERS[file_format].read_path(spark, path, glob_filter)


def read_uploaded_records(
    spark: SparkSession, source_dir: str, formats: Sequence[str]
) -> DataFrame:
    """Read accepted and rejected records from the uploads in the given formats."""
    folder = folders.join_path(source_dir, _LANDING)
    if not folders.exists(spark, folder):
        return read_records(read_table(spark, source_dir, _LANDING), formats)
    extension_globs = {
        fmt: "".join(f"[{letter}{letter.upper()}]" for letter in fmt) for fmt in formats
    }
    return union_by_name(
        [_read_path(spark, folder, fmt, f"*.{extension_globs[fmt]}") for fmt in formats]
    )


def read_batch_records(files_df: DataFrame) -> DataFrame:
    """Read accepted and rejected records from one micro-batch of `stream_uploads`.

    Only file paths are collected to the driver; Spark has already listed them to plan the batch.
    """
    if "content" in files_df.columns:
        return read_records(files_df)
    paths_by_format = (
        filter_by_format(files_df)
        .groupBy(infer_file_format())
        .agg(F.collect_list("path"))
        .take(len(FORMATS))
    )
    record_dfs = [
        _read_path(
            files_df.sparkSession,
            [folders.escape_glob(path) for path in paths],
            file_format,
        )
        for file_format, paths in paths_by_format
    ]
    return (
        union_by_name(record_dfs)
        if record_dfs
        else read_records(files_df.limit(0).withColumn("content", F.lit(b"")))
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Read the `header` of every workbook and CSV file."""
    header_formats = ("xlsx", "csv")
    return union_by_name(
        [
            _READERS[fmt].read_headers(filter_by_format(files_df, [fmt]))
            for fmt in header_formats
        ]
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a full extract as 26 string columns.

    The path may be a file or a folder of part files. It is read as Parquet unless its extension is
    an upload format. The extract replaces the whole catalog, so a malformed record fails the read.
    """
    path = str(path).rstrip("/")
    extension = path.rpartition(".")[2].lower()
    if extension not in FORMATS:
        return spark.read.schema(BRONZE_SCHEMA).parquet(path)
    records_df = _read_path(spark, path, extension)
    error_expr = F.raise_error(F.concat_ws(": ", "source_file", "reason", "raw_record"))
    is_valid = F.when(F.isnull("reason"), True).otherwise(error_expr)
    return records_df.filter(is_valid).select(*RECORD_FIELDS)
