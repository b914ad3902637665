"""Build answers (what, why and fix) from the Gold table summary and column detail tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.assistant.selections import (
    join_affected_columns,
    select_evidence_rows,
    select_tables,
    with_selection,
)
from stewardry.assistant.wording import QUESTION_FIELDS
from stewardry.functions.aggregates import sum_or_zero
from stewardry.functions.rounding import to_hundredths, percentage, rounded_ratio
from stewardry.operators.skew import join_lookup
from stewardry.rules import FLAGS, REMEDIES, TIERS, Remedy
from stewardry.schema import TABLE_IDENTITY, TABLE_KEY
from stewardry.sources.scratch import materialize, materialize_counting

# Maximum number of columns listed in the answer text. The evidence includes all of them.
MAX_LISTED_COLUMNS = 10

# Map each (subject, measure) to a format string and the columns that supply its arguments.
_OWNERSHIP_TEMPLATE = (
    "Column-level ownership is %s%%, over %d column(s) in %d table(s).",
    ("value", "column_count", "table_count"),
)
_ANSWER_TEMPLATES = {
    ("tables", "count"): (
        "%d table(s) match: %d High, %d Medium and %d Low. The largest is %s.",
        ("table_count", "high_tables", "medium_tables", "low_tables", "top_table_key"),
    ),
    ("columns", "count"): (
        "%d column(s) in %d table(s) match.",
        ("column_count", "table_count"),
    ),
    ("tables", "completeness"): (
        "%d table(s) are %s%% complete on average.",
        ("table_count", "value"),
    ),
    ("columns", "completeness"): (
        "%d column(s) are %s%% complete on average.",
        ("column_count", "value"),
    ),
    ("tables", "ownership"): _OWNERSHIP_TEMPLATE,
    ("columns", "ownership"): _OWNERSHIP_TEMPLATE,
    ("tables", "largest"): (
        "%s is the largest, with %d column(s).",
        ("top_table_key", "column_count"),
    ),
    ("columns", "largest"): (
        "%s has the most such columns, %d.",
        ("top_table_key", "column_count"),
    ),
    ("tables", "lowest"): (
        "%s is the least complete, at %s%%.",
        ("top_table_key", "value"),
    ),
    ("columns", "lowest"): ("The least complete columns score %s%%.", ("value",)),
}

_INCOMPLETE_METADATA_REMEDY = Remedy(
    why="Missing descriptions, stewards and labels keep tables out of the High tier.",
    fix="fill in the missing governance fields",
)


def _sum_over_matching_columns(value_expr: str) -> Column:
    """Sum a SQL expression over all matching columns; it can refer to the profile as `kind`."""
    per_table = F.expr(
        f"aggregate(matching, 0L, (so_far, kind) -> so_far + kind.count * {value_expr})"
    )
    return F.sum(per_table * F.col("alike"))


def _aggregate_selection_metrics(selected_tables: DataFrame) -> DataFrame:
    """Aggregate metrics per selection; `top` is the table with the most matching columns."""
    column_count = _sum_over_matching_columns("1")
    negated_size = F.expr(
        "-aggregate(matching, 0L, (so_far, kind) -> so_far + kind.count)"
    ).alias("size")
    column_score_millionths = _sum_over_matching_columns(
        "bigint(round(kind.row_completeness_pct * 1e6))"
    )
    group_size = F.col("alike")
    tier = F.col("maturity_tier")
    table_score_hundredths = F.sum(
        to_hundredths(F.col("table_completeness_pct")) * group_size
    )
    return selected_tables.groupBy("selection").agg(
        F.sum(group_size).alias("table_count"),
        column_count.alias("column_count"),
        F.min(
            F.struct(negated_size, *TABLE_IDENTITY, "subject", "asks_about", "matching")
        ).alias("top"),
        rounded_ratio(table_score_hundredths, F.sum(group_size) * 100, 1).alias(
            "table_score"
        ),
        F.min("table_completeness_pct").alias("lowest_table_score"),
        F.round(F.round(column_score_millionths / column_count / 1e6, 5), 2).alias(
            "column_score"
        ),
        *(
            sum_or_zero(F.when(tier == name, group_size)).alias(
                f"{name.lower()}_tables"
            )
            for name in TIERS
        ),
        *(
            _sum_over_matching_columns(f"int(kind.{flag})").alias(f"{flag}_columns")
            for flag in FLAGS
        ),
    )


def _list_affected_column_names(metrics: DataFrame, detail: DataFrame) -> DataFrame:
    """List the affected columns of each selection's top table, adding "and more" if truncated."""
    columns = join_affected_columns(metrics.select("selection", "top.*"), detail)
    name = F.coalesce(F.nullif("column_name", F.lit("")), "column_id")
    row_number = F.row_number().over(Window.partitionBy("selection").orderBy(name))
    entry = (
        F.when(F.col("place") > MAX_LISTED_COLUMNS, "and more")
        .otherwise(name)
        .alias("entry")
    )
    return (
        columns.withColumn("place", row_number)
        .filter(F.col("place") <= MAX_LISTED_COLUMNS + 1)
        .groupBy("selection")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", entry)))["entry"].alias(
                "column_names"
            )
        )
    )


def _requested_metric() -> Column:
    """Return the metric that the question asks for."""
    measure = F.col("measure")
    is_table_subject = F.col("subject") == "tables"
    column_count = F.col("column_count")
    return (
        F.when((measure == "count") & is_table_subject, F.col("table_count"))
        .when(measure == "count", column_count)
        .when(column_count == 0, None)
        .when(measure == "largest", column_count)
        .when(
            measure == "ownership",
            percentage(column_count - F.col("unowned_columns"), column_count, 2),
        )
        .when(~is_table_subject, F.col("column_score"))
        .when(measure == "lowest", F.col("lowest_table_score"))
        .otherwise(F.col("table_score"))
    )


def _format_answer_text() -> Column:
    answer_text = (
        F.when(
            ~F.col("understood"),
            "This question cannot be answered from the governance tables.",
        )
        .when(
            F.isnull("selection"),
            "This question is not clear. Please ask it in other words.",
        )
        .when(F.col("table_count") == 0, F.format_string("No %s match.", "subject"))
    )
    for (subject, measure), (template, arg_columns) in _ANSWER_TEMPLATES.items():
        is_requested = (F.col("subject") == subject) & (F.col("measure") == measure)
        answer_text = answer_text.when(
            is_requested, F.format_string(template, *arg_columns)
        )
    columns_text = F.format_string(
        "Columns in %s: %s.", "top_table_key", F.array_join("column_names", ", ")
    )
    return F.concat_ws(
        " ", answer_text, F.when(F.isnotnull("column_names"), columns_text)
    )


def _remedy_conditions() -> list[tuple[Column, Remedy]]:
    """Pair each remedy with the condition under which it applies.

    A remedy applies if its issue occurs and the question is either general or about that issue.
    """
    has_no_rule_filter = F.size("asks_about") == 0
    is_requested = {flag: F.array_contains("asks_about", flag) for flag in FLAGS}
    is_requested["unowned"] |= F.col("measure") == "ownership"
    is_general = has_no_rule_filter & (F.col("measure") != "ownership")
    remedies = [
        ((is_general | is_requested[flag]) & (F.col(f"{flag}_columns") > 0), remedy)
        for flag, remedy in REMEDIES.items()
    ]
    return [
        *remedies,
        (
            is_general & (F.col("high_tables") < F.col("table_count")),
            _INCOMPLETE_METADATA_REMEDY,
        ),
    ]


def answer_questions(
    parsed_questions: DataFrame, summary: DataFrame, detail: DataFrame
) -> DataFrame:
    """Answer the questions parsed by `wording.parse_questions`; decline any it could not parse.

    An unqualified table name covers all tables with that name, and their count is reported.
    Ownership questions use the official metric: the percentage of columns with a steward.
    """
    requests, request_count = materialize_counting(with_selection(parsed_questions))
    metrics = materialize(
        _aggregate_selection_metrics(select_tables(requests, summary, detail))
    )
    metrics_with_names = metrics.join(
        _list_affected_column_names(metrics, detail), "selection", "left"
    )
    counts = {
        count_col: F.when(F.isnotnull("selection"), F.zeroifnull(count_col))
        for count_col in ("table_count", "column_count")
    }
    remedies = _remedy_conditions()
    why = F.concat_ws(
        " ", *(F.when(applies, remedy.why) for applies, remedy in remedies)
    )
    fix = F.concat_ws(
        "; ", *(F.when(applies, remedy.fix) for applies, remedy in remedies)
    )
    return (
        join_lookup(
            requests,
            metrics_with_names,
            ["selection"],
            ["question_id"],
            "left",
            request_count,
        )
        .withColumns({**counts, "top_table_key": F.col("top")[TABLE_KEY]})
        .withColumn("value", _requested_metric())
        .select(
            *QUESTION_FIELDS,
            "subject",
            "measure",
            "selection",
            "value",
            *counts,
            "top_table_key",
            _format_answer_text().alias("what"),
            F.nullif(why, F.lit("")).alias("why"),
            F.nullif(fix, F.lit("")).alias("fix"),
        )
    )


def get_answer_evidence(
    parsed_questions: DataFrame, summary: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return the rows that support the answers, keyed by `selection`.

    There is one row per affected column. A selected table with no affected columns (e.g. one
    selected by tier) gets a single row with null column fields.
    """
    return select_evidence_rows(with_selection(parsed_questions), summary, detail)
