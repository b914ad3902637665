"""Parse JSON Lines files, requiring exactly one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.schema import BRONZE_SCHEMA
from stewardry.sources.records import (
    Paths,
    to_records,
    decode_utf8,
    decode_bytewise,
    read_lines,
    spread,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# `from_json` stops after the first value and ignores trailing content. To detect that, each line is
# wrapped in an array whose second and final element must be a sentinel object with this key.
_END_OF_LINE_SENTINEL = "_stewardry_end_of_line"


def read_records(files: DataFrame) -> DataFrame:
    """Parse uploaded JSON Lines files into records."""
    lines = files.select(
        "source_file",
        F.posexplode(F.split(decode_bytewise("content"), "\n")).alias("line", "raw"),
    )
    return _parse_lines(
        spread(lines, "source_file", "line").withColumn("text", decode_utf8("raw"))
    )


def read_path(spark: SparkSession, path: Paths, names: str = "*") -> DataFrame:
    """Read a JSON Lines file of any size, or the files in a directory matching the `names` glob."""
    return _parse_lines(read_lines(spark, path, names))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line of `text`, rejecting truncated objects, arrays and plain text."""
    wrapped = F.concat(
        F.lit("["),
        F.make_valid_utf8("text"),
        F.lit(f',{{"{_END_OF_LINE_SENTINEL}":true}}]'),
    )
    values = F.from_json(
        wrapped,
        f"array<struct<{BRONZE_SCHEMA}, {_END_OF_LINE_SENTINEL} boolean>>",
        _STRICT,
    )
    record = F.get("values", 0)
    sentinel = F.get("values", 1)
    is_object = (
        (F.array_size("values") == 2)
        & record.isNotNull()
        & sentinel[_END_OF_LINE_SENTINEL]
    )
    rejection_reason = F.when(~F.is_valid_utf8("text"), "invalid encoding").when(
        ~is_object.eqNullSafe(True), "not a JSON object"
    )
    parsed = (
        lines.filter(F.col("text").rlike(r"\S"))
        .withColumn("values", values)
        .withColumns({"record": record, "reason": rejection_reason})
    )
    return to_records(parsed, "record.{field}", F.col("text"))
