"""Reassemble multiline CSV records from files read in parallel splits.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. However,
each line either preserves the quote state, toggles it, or resets it to a fixed value. These state
transitions are composed per split, propagated across the file's splits, and then applied line by
line within each split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stewardry.sources.scratch import materialize

_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ALL_CLOSED = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"

_FILE_KEY = ["source_file", "path"]
_SPLIT_KEY = [*_FILE_KEY, "split"]


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's quote state transition.

    `flips` is 1 if the line toggles the state. `settles` is the state that the line resets to
    (1 means inside quotes), or null if the result depends on the previous state.
    """
    text = F.make_valid_utf8("text")
    end_states = {
        "from_outside": ~text.rlike(_ALL_CLOSED),
        "from_inside": ~F.concat(F.lit('"'), text).rlike(_ALL_CLOSED),
    }
    return lines.withColumns(
        {"line": F.monotonically_increasing_id(), **end_states}
    ).selectExpr(
        *lines.columns,
        "line",
        "int(from_outside AND NOT from_inside) AS flips",
        "if(from_outside = from_inside, int(from_inside), NULL) AS settles",
    )


def _accumulate_quote_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's transition with the cumulative transition up to and including that row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reset_offset = F.last(F.col("settles") + F.col("flips"), ignorenulls=True).over(
        running_window
    )
    with_parity = df.withColumn("flips", F.sum("flips").over(running_window) % 2)
    return with_parity.withColumn("settles", (reset_offset + F.col("flips")) % 2)


def _merge_open_fragments(
    fragments: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Concatenate each `text` fragment that ends inside quotes (`is_open`) with the next one."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_part = F.element_at("parts", -1)
    return (
        fragments.withColumn(
            "record", F.count_if(~F.col("is_open")).over(preceding_window)
        )
        .groupBy(*keys, "record")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "is_open"))).alias(
                "parts"
            )
        )
        .select(
            *_FILE_KEY,
            "record",
            F.col("parts")[0]["place"].alias("place"),
            F.array_join("parts.text", "\n").alias("text"),
            last_part["is_open"].alias("is_open"),
        )
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge the output of `records.read_lines` into non-empty CSV records.

    Returns each record's `text` and its position in the file (`place`). An unterminated quote
    consumes the rest of the file as a single record.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    transitions = materialize(
        _accumulate_quote_transitions(_with_quote_transitions(lines), split_window)
    )
    split_aggs = (F.max_by(name, "line").alias(name) for name in ("flips", "settles"))
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("split")
    start_states = _accumulate_quote_transitions(
        transitions.groupBy(*_SPLIT_KEY).agg(*split_aggs), file_window
    ).select(
        *_SPLIT_KEY,
        F.lag(F.coalesce("settles", "flips"), default=0)
        .over(file_window)
        .alias("start"),
    )
    quote_state = F.coalesce("settles", (F.col("start") + F.col("flips")) % 2)
    with_state = transitions.join(start_states, _SPLIT_KEY).withColumns(
        {"is_open": quote_state == 1, "place": F.struct("split", "line")}
    )
    fragments = _merge_open_fragments(with_state, _SPLIT_KEY, "line")
    at_boundary = F.expr("record = 0 OR is_open")
    records = fragments.filter(~at_boundary).union(
        _merge_open_fragments(fragments.filter(at_boundary), _FILE_KEY, "place")
    )
    text = F.col("text")
    without_last_byte = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")
    without_trailing_cr = F.when(text.endswith("\r"), without_last_byte)
    return records.withColumn("text", without_trailing_cr.otherwise(text)).filter(
        "text != ''"
    )
