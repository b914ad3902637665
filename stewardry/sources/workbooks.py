"""Read the first sheet of each uploaded Excel workbook, mapping columns by its header row.

Files are distributed across the cluster, unzipped and split into blocks of rows. Blocks after a
file's first are repartitioned for parsing, which is most of the work, so one large workbook does
not become a straggler. A file is accepted only if all its blocks parse, so its size never affects
the result.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stewardry.operators.skew import join_lookup
from stewardry.sources import sheet_blocks, sheet_cells
from stewardry.sources.records import (
    to_records,
    find_field_positions,
    align_cells_to_schema,
    spread,
)
from stewardry.sources.scratch import materialize, materialize_with_metrics

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheet_blocks)
cloudpickle.register_pickle_by_value(sheet_cells)


def _parse_blocks(files_df: DataFrame, *drop_columns: str) -> DataFrame:
    """Return the parsed blocks of readable files, plus one `reason` block per unreadable file."""
    schema = from_arrow_schema(sheet_cells.SCHEMA)
    repartitioned_df = spread(files_df.select("source_file", "content"), "source_file")
    split_df, unparsed_count = materialize_with_metrics(
        repartitioned_df.mapInArrow(sheet_blocks.cut_files, schema).drop(*drop_columns),
        F.count("xml"),
    )
    if not unparsed_count:
        return split_df
    unparsed_df = spread(split_df.where("xml IS NOT NULL"), "source_file", "block")
    parsed_df = materialize(
        unparsed_df.mapInArrow(sheet_cells.parse_blocks, schema).drop(*drop_columns)
    )
    blocks_df = split_df.where("xml IS NULL").union(parsed_df)
    errors_by_file = blocks_df.where("reason IS NOT NULL").groupBy("source_file")
    first_errors_df = errors_by_file.agg(F.min("block").alias("first_fault"))
    joined_df = join_lookup(
        blocks_df,
        first_errors_df,
        ["source_file"],
        ["block"],
        "left",
        unparsed_count + 2,
    )
    return joined_df.where("first_fault IS NULL OR block = first_fault")


def read_headers(files_df: DataFrame) -> DataFrame:
    """Each file's `header` names; null for an unreadable workbook."""
    return (
        _parse_blocks(files_df, "rows")
        .where("block = 0 OR reason IS NOT NULL")
        .select("source_file", "header")
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """The non-empty rows after each header, and one rejected row per unreadable workbook."""
    parsed_df = (
        _parse_blocks(files_df)
        .withColumn("places", find_field_positions(F.col("header")))
        .withColumn("cells", F.explode_outer("rows"))
        .where("cells IS NOT NULL OR reason IS NOT NULL")
        .withColumn("values", align_cells_to_schema("cells", "places"))
    )
    return to_records(parsed_df, "values[{index}]")
