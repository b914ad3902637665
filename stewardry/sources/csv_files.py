"""Parse uploaded CSV files, mapping fields by each file's own header.

Spark's CSV source matches fields by position and needs files on disk, whereas uploads differ in
field order and arrive as bytes. Each file is split into records by the task that reads it; the
records are then repartitioned so that one large file does not cause a straggler task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators.skew import join_lookup
from stewardry.sources.csv_lines import join_quoted_lines
from stewardry.sources.records import (
    Paths,
    to_records,
    decode_utf8,
    decode_bytewise,
    find_field_positions,
    align_cells_to_schema,
    read_lines,
    spread,
)
from stewardry.sources.scratch import materialize_counting

# All quantifiers are possessive, so matching never backtracks regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UP_TO_SEPARATOR = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UP_TO_SEPARATOR}"
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_HEADER = rf"\A(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)"
_CELL = rf'\G({_QUOTED}|[^",][^,]*+|),'


def _split_records(content: str) -> Column:
    return F.array_remove(
        F.regexp_extract_all(decode_bytewise(content), F.lit(_RECORD), 1), ""
    )


def _split_cells(record: Column) -> Column:
    """Split a record into raw cells, stopping at the first cell with invalid quoting."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL), 1)


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _parse_cell(cell: Column) -> Column:
    return F.when(~cell.isin("", '""'), _unquote(cell))


def _parse_header(header: Column) -> Column:
    return F.transform(_split_cells(F.make_valid_utf8(header)), _unquote)


def _build_header_layout() -> list[Column]:
    """Build columns for the schema fields' positions in `header` and its total field count."""
    return [
        find_field_positions(F.col("header")).alias("places"),
        F.array_size("header").alias("width"),
    ]


def read_headers(files: DataFrame) -> DataFrame:
    """Return each file's column names as `header`, or null for an empty file."""
    raw_headers = files.select(
        "source_file",
        F.regexp_extract(decode_bytewise("content"), _HEADER, 1).alias("raw"),
    )
    column_names = F.when(F.col("raw") != "", _parse_header(decode_utf8("raw")))
    return raw_headers.select("source_file", column_names.alias("header"))


def read_records(files: DataFrame) -> DataFrame:
    """Parse each file's data rows, rejecting any whose field count differs from the header's."""
    split_files = (
        files.select("source_file", _split_records("content").alias("records"))
        .withColumn("header", _parse_header(decode_utf8(F.get("records", 0))))
        .select("source_file", *_build_header_layout(), "records")
    )
    data_rows = F.slice("records", 2, F.array_size("records"))
    records = split_files.select(
        "source_file", "places", "width", F.posexplode(data_rows).alias("line", "raw")
    )
    return _parse_records(
        spread(records, "source_file", "line").withColumn("text", decode_utf8("raw"))
    )


def read_path(spark: SparkSession, path: Paths, names: str = "*") -> DataFrame:
    """Read a CSV file of any size, or the files in a directory that match the `names` glob."""
    records, record_count = materialize_counting(
        join_quoted_lines(read_lines(spark, path, names))
    )
    headers = (
        records.groupBy("path")
        .agg(F.min(F.struct("place", "text")).alias("first"))
        .withColumn("header", _parse_header(F.col("first.text")))
        .select(
            "path", F.col("first.place").alias("header_place"), *_build_header_layout()
        )
    )
    with_header = join_lookup(
        records, headers, ["path"], ["place"], "inner", record_count
    )
    return _parse_records(with_header.filter("place != header_place"))


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's `text` into fields, using the columns from `_build_header_layout`."""
    rejection_reason = (
        F.when(~F.is_valid_utf8("text"), "invalid encoding")
        .when(F.array_size("written") == 0, "invalid quoting")
        .when(F.array_join("written", ",") != F.col("text"), "invalid quoting")
        .when(F.array_size("written") < F.col("width"), "too few fields")
        .when(F.array_size("written") > F.col("width"), "too many fields")
    )
    parsed = (
        records.withColumn("written", _split_cells(F.col("text")))
        .withColumn("reason", rejection_reason)
        .withColumn(
            "values",
            F.transform(align_cells_to_schema("written", "places"), _parse_cell),
        )
    )
    return to_records(parsed, "values[{index}]", F.col("text"))
