"""Common output schema and parsing helpers for the upload readers.

A reader takes rows of `source_file` and `content`. It returns one row per record: `source_file`,
the 26 string fields and, for rejected records, a `reason` and the `raw_record`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.schema import RECORD_FIELDS

# One or more file or folder paths.
Paths = str | list[str]

# Maps each byte to one character. Delimiters are ASCII, so text can be split before UTF-8
# validation, and an invalid byte rejects one record instead of the whole file.
_BYTEWISE_ENCODING = "ISO-8859-1"


def decode_bytewise(content: Column | str) -> Column:
    """Decode UTF-8 file content as one character per byte and strip the byte-order mark."""
    text = F.decode(content, _BYTEWISE_ENCODING)
    return F.regexp_replace(text, r"\A\xEF\xBB\xBF", "")


def read_lines(spark: SparkSession, path: Paths, glob_filter: str = "*") -> DataFrame:
    """Read each line of the files matching `glob_filter` as `source_file` and `text`.

    Spark splits files of any size across tasks. Each row also includes its file `path` and the
    offset of its input `split`.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, lineSep="\n", pathGlobFilter=glob_filter).select(
        file_name.alias("source_file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )


def decode_utf8(bytewise_text: Column | str) -> Column:
    """Reinterpret text from `decode_bytewise` as UTF-8. The result may be invalid UTF-8."""
    return F.encode(bytewise_text, _BYTEWISE_ENCODING).cast("string")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows evenly for parsing, which costs far more than their stored size suggests."""
    spark = df.sparkSession
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def find_field_positions(header: Column) -> Column:
    """Return each schema field's first zero-based position in the header, or -1 if missing."""
    field_names = F.split(F.lit(",".join(RECORD_FIELDS)), ",")
    return F.transform(
        field_names, lambda field: (F.array_position(header, field) - 1).cast("int")
    )


def align_cells_to_schema(cells_column: str, positions_column: str) -> Column:
    """Select a row's cells for the 26 fields, using positions from `find_field_positions`."""
    return F.transform(positions_column, lambda position: F.get(cells_column, position))


def to_records(
    parsed_df: DataFrame, expr_template: str, raw_text: Column | None = None
) -> DataFrame:
    """Project rows with `source_file` and `reason` columns onto the common reader schema.

    `expr_template` is the SQL expression for one field, with an `{index}` or `{field}` placeholder.
    Rejected records (those with a `reason`) keep `raw_text` as their `raw_record`.
    """
    raw_record = (
        F.lit(None) if raw_text is None else F.when(F.isnotnull("reason"), raw_text)
    )
    field_exprs = (
        f"{expr_template.format(index=index, field=field)} AS {field}"
        for index, field in enumerate(RECORD_FIELDS)
    )
    with_raw_record_df = parsed_df.withColumn(
        "raw_record", F.make_valid_utf8(raw_record)
    )
    return with_raw_record_df.selectExpr(
        "source_file", *field_exprs, "reason", "raw_record"
    )


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the accepted records to load into Bronze."""
    return records_df.filter("reason IS NULL").select("source_file", *RECORD_FIELDS)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected records and files to quarantine."""
    return records_df.filter("reason IS NOT NULL").select(
        "source_file", "reason", "raw_record"
    )
