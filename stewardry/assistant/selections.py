"""Resolve questions to the tables and columns they refer to.

A question's `selection` is the sequence of steps in its thread so far, each filtering the result of
the previous one. Each distinct selection is evaluated once, and is joined only to tables that match
all the names it specifies. A table's columns are aggregated into a few profiles (`kinds`), one per
score and set of rule violations, so evaluation cost does not depend on table width.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.assistant import conditions
from stewardry.assistant.wording import NAME_FIELDS, QUESTION_ORDER
from stewardry.functions.aggregates import array_sum
from stewardry.operators.grouping import get_first_per_key, union_by_name
from stewardry.operators.lookup import LookupTable
from stewardry.operators.sieve import bloom_join
from stewardry.operators.skew import find_hot_keys
from stewardry.rules import FLAG_COUNTS, FLAGS
from stewardry.schema import COLUMN_KEY, TABLE_IDENTITY, TABLE_KEY, TABLE_NAMES
from stewardry.sources.records import spread
from stewardry.sources.scratch import materialize

# Measures that select a single top-ranked table, which follow-up questions then refer to.
RANKING_MEASURES = ("largest", "lowest")
MEASURES = ("count", "completeness", "ownership", *RANKING_MEASURES)

_COLUMN_PROFILE_FIELDS = (*FLAGS, "row_completeness_pct")
_TABLE_FIELDS = (*TABLE_IDENTITY, "table_completeness_pct", "maturity_tier")
_COLUMN_FIELDS = (*COLUMN_KEY, "column_name", "row_completeness_pct", *FLAGS)
_SELECTED_TABLE_FIELDS = (
    "selection",
    "subject",
    "asks_about",
    *_TABLE_FIELDS,
    "matching",
)

# A scope is a join key built from either the table key or any combination of these name fields.
_SCOPE_FIELDS = tuple(field for field in NAME_FIELDS if field != TABLE_KEY)


def with_selection(parsed_questions: DataFrame) -> DataFrame:
    """Add each question's `steps` and their string form, `selection` (null if any step is invalid).

    `asks_about` lists the rules whose violations the steps select.
    """
    normalized = F.col("signed")
    is_supported = F.col("subject").isin("tables", "columns") & F.col("measure").isin(
        *MEASURES
    )
    ranking_measure = F.when(F.col("measure").isin(*RANKING_MEASURES), F.col("measure"))
    step = F.struct(
        "subject",
        conditions.parse_clauses(normalized).alias("clauses"),
        ranking_measure.alias("pick"),
    )
    step_text = F.concat_ws(
        " ", ranking_measure, "subject", F.nullif("conditions", F.lit(""))
    )
    thread_window = Window.partitionBy(F.coalesce("thread", "question_id")).orderBy(
        *QUESTION_ORDER
    )
    is_valid = F.bool_and(
        F.col("understood") & is_supported & conditions.is_well_formed(normalized)
    ).over(thread_window)
    literals = F.flatten(F.flatten("steps.clauses"))
    return (
        parsed_questions.withColumn(
            "signed", conditions.normalize_conditions(F.col("conditions"))
        )
        .select(
            *parsed_questions.columns,
            F.collect_list(step).over(thread_window).alias("steps"),
            F.when(
                is_valid,
                F.array_join(F.collect_list(step_text).over(thread_window), " / "),
            ).alias("selection"),
        )
        .withColumn(
            "asks_about",
            F.filter(
                F.lit(list(FLAGS)),
                lambda flag: F.arrays_overlap(
                    literals,
                    F.array(F.concat(F.lit("+"), flag), F.lit("+non_compliant")),
                ),
            ),
        )
    )


def _selection_scopes() -> Column:
    """Derive a selection's scopes from its name clauses before any ranking; "" is the whole catalog.

    Names form a composite key, because the number of tables sharing a single name grows with the
    catalog.
    """
    all_clauses = F.flatten(F.col("up_to_pick")["clauses"])

    def get_name_predicates(field: str) -> Column:
        name_clauses = F.filter(
            all_clauses,
            lambda clause: F.forall(clause, lambda x: x.startswith(f"+{field}=")),
        )
        return F.array_distinct(
            F.transform(F.get(name_clauses, 0), lambda x: F.substr(x, F.lit(2)))
        )

    def narrow_scopes(scopes: Column, field: str) -> Column:
        def extend_scope(scope: Column) -> Column:
            extended = F.transform(
                get_name_predicates(field),
                lambda name: F.concat(scope, F.lit(" "), name),
            )
            return F.coalesce(extended, F.array(scope))

        return F.flatten(F.transform(scopes, extend_scope))

    return F.coalesce(
        get_name_predicates(TABLE_KEY),
        reduce(narrow_scopes, _SCOPE_FIELDS, F.array(F.lit(""))),
    )


def _table_scopes(is_wide: bool) -> Column:
    """Return a table's wide or narrow scopes. Narrow scopes include the table key or database."""
    scopes = [] if is_wide else [F.concat(F.lit(f"{TABLE_KEY}="), TABLE_KEY)]
    scopes += [
        F.concat(F.lit(""), *(F.concat(F.lit(f" {field}="), field) for field in fields))
        for count in range(len(_SCOPE_FIELDS) + 1)
        for fields in combinations(_SCOPE_FIELDS, count)
        if is_wide == ("database_name" not in fields)
    ]
    return F.array(*scopes)


def _join_on_scope(tables: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each table to every row of `selections` whose `scope` contains it.

    Wide scopes are joined separately: they stay few enough to broadcast even when the narrow
    scopes do not.
    """
    scope = F.col("scope")
    is_narrow = scope.startswith(TABLE_KEY) | scope.contains(" database_name=")

    def join_scopes(is_wide: bool) -> DataFrame:
        scoped_tables = tables.withColumn("scope", F.explode(_table_scopes(is_wide)))
        lookup = LookupTable.of(selections.filter(is_narrow != is_wide))
        return bloom_join(
            scoped_tables.filter(scope.isNotNull()), lookup, ["scope"], [TABLE_KEY]
        )

    return union_by_name([join_scopes(True), join_scopes(False)])


def _tables(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Return each table's score, tier, predicates, rule violations and column profiles."""
    violations = conditions.violation_predicates({flag: F.col(flag) for flag in FLAGS})
    profile = F.struct(*_COLUMN_PROFILE_FIELDS, "count", violations.alias("rules"))
    profiles = (
        detail.groupBy(*TABLE_NAMES, *_COLUMN_PROFILE_FIELDS)
        .count()
        .groupBy(F.struct(*TABLE_NAMES).alias("names"))
        .agg(F.sort_array(F.collect_list(profile)).alias("kinds"))
    )
    flags = {flag: F.col(count_col) > 0 for flag, count_col in zip(FLAGS, FLAG_COUNTS)}
    return summary.join(profiles, F.struct(*TABLE_NAMES) == F.col("names")).select(
        *TABLE_IDENTITY,
        "table_completeness_pct",
        "maturity_tier",
        conditions.table_predicates().alias("facts"),
        conditions.violation_predicates(flags).alias("rules"),
        "kinds",
    )


def _apply_step(left: Column, step: Column) -> Column:
    """Filter the remaining column profiles (`left`) by one step.

    A table that passes a table-level step has all of its profiles restored.
    """

    def satisfies_step(violations: Column, score: Column) -> Column:
        return conditions.satisfies_clauses(
            step["clauses"], F.col("facts"), violations, score
        )

    column_step_result = F.filter(
        left,
        lambda profile: satisfies_step(
            profile["rules"], profile["row_completeness_pct"]
        ),
    )
    table_matches = (F.size(left) > 0) & satisfies_step(
        F.col("rules"), F.col("table_completeness_pct")
    )
    table_step_result = F.when(table_matches, F.col("kinds")).otherwise(
        F.slice(left, 1, 0)
    )
    return F.when(step["subject"] == "columns", column_step_result).otherwise(
        table_step_result
    )


def _select_top_table(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked table per selection, then apply the remaining steps.

    Ties are broken by the smallest key.
    """
    step = F.element_at("up_to_pick", -1)
    min_column_score = F.array_min("matching.row_completeness_pct")
    is_largest = step["pick"] == "largest"
    is_table_subject = step["subject"] == "tables"
    sort_key = (
        F.when(is_largest, -array_sum(F.col("matching.count")))
        .when(is_table_subject, F.col("table_completeness_pct"))
        .otherwise(min_column_score)
    )
    initial_profiles = F.filter(
        "matching",
        lambda profile: is_largest
        | is_table_subject
        | (profile["row_completeness_pct"] == min_column_score),
    )
    top_tables = get_first_per_key(
        candidates, ["selection"], [sort_key, *TABLE_IDENTITY]
    )
    evaluated = top_tables.withColumn(
        "matching", F.aggregate("after_pick", initial_profiles, _apply_step)
    )
    return evaluated.filter("size(matching) > 0")


def _get_distinct_selections(requests: DataFrame) -> DataFrame:
    """Return one row per distinct selection and `scope`; `unnamed` lists its unused name fields."""
    unused_fields = F.filter(
        F.lit(list(NAME_FIELDS)),
        lambda field: ~F.col("selection").contains(F.concat(field, F.lit("="))),
    )
    is_ranking_step = F.transform("steps", lambda step: step["pick"].isNotNull())
    step_count = F.size("steps")
    split_position = F.coalesce(
        F.nullif(F.array_position(is_ranking_step, True).cast("int"), F.lit(0)),
        step_count,
    )
    return (
        requests.filter("selection IS NOT NULL")
        .dropDuplicates(["selection"])
        .select(
            "selection",
            "subject",
            "asks_about",
            unused_fields.alias("unnamed"),
            F.slice("steps", 1, split_position).alias("up_to_pick"),
            F.slice("steps", split_position + 1, step_count).alias("after_pick"),
        )
        .withColumn("picks", F.element_at("up_to_pick", -1)["pick"].isNotNull())
        .withColumn("scope", F.explode(_selection_scopes()))
    )


def _filter_matching_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the (selection, table) pairs that have `matching` profiles before any ranking."""
    # Explode a single-element array so that Spark does not re-evaluate the steps in the filter.
    matching = F.explode(
        F.array(F.aggregate("up_to_pick", F.col("kinds"), _apply_step))
    )
    return pairs.withColumn("matching", matching).filter("size(matching) > 0")


def _match_equivalent_tables(tables: DataFrame, selections: DataFrame) -> DataFrame:
    """Apply `_filter_matching_pairs` once per group of tables that are equivalent for a selection.

    The first table represents each group, and `alike` holds the group size.
    """
    join_keys = ["scope", "unnamed"]
    relevant_predicates = F.filter(
        "facts",
        lambda predicate: ~F.array_contains(
            "unnamed", F.substring_index(predicate, "=", 1)
        ),
    )
    group_keys = (
        *join_keys,
        "facts",
        "table_completeness_pct",
        "maturity_tier",
        "rules",
        "kinds",
    )
    groups = (
        _join_on_scope(tables, selections.select(*join_keys).distinct())
        .withColumn("facts", relevant_predicates)
        .groupBy(F.xxhash64(*group_keys), *group_keys)
        .agg(
            F.min(F.struct(*TABLE_IDENTITY)).alias("first"), F.count("*").alias("alike")
        )
        .select(*group_keys, "first.*", "alike")
    )
    return _filter_matching_pairs(
        LookupTable.of(selections).join_to(materialize(groups), join_keys, [TABLE_KEY])
    )


def select_tables(
    requests: DataFrame, summary: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return the tables for each requested `selection`, with their `matching` column profiles.

    Each row represents a group of `alike` equivalent tables and identifies the first of them.
    """
    matches = _match_equivalent_tables(
        materialize(_tables(summary, detail)),
        materialize(_get_distinct_selections(requests)),
    )
    top_tables = _select_top_table(matches.filter("picks")).withColumn(
        "alike", F.lit(1)
    )
    return (
        matches.filter("NOT picks")
        .union(top_tables)
        .select(*_SELECTED_TABLE_FIELDS, "alike")
    )


def affected_column_profiles() -> Column:
    """Return the matching profiles that are requested directly or violate a rule in `asks_about`."""
    return F.filter(
        "matching",
        lambda profile: (F.col("subject") == "columns")
        | F.arrays_overlap(profile["rules"], "asks_about"),
    )


def join_affected_columns(selected_tables: DataFrame, detail: DataFrame) -> DataFrame:
    """Expand each selected table to one row per column in its `affected_column_profiles`."""
    profiles = selected_tables.select("*", F.inline(affected_column_profiles())).drop(
        "matching", "count", "rules"
    )
    columns = detail.select(*TABLE_NAMES, *_COLUMN_FIELDS)
    return bloom_join(
        columns,
        LookupTable.of(profiles),
        [*TABLE_NAMES, *_COLUMN_PROFILE_FIELDS],
        COLUMN_KEY,
    )


def _attach_table_columns(tables: DataFrame, detail: DataFrame) -> DataFrame:
    """Add a `columns` array to each table. Very wide tables are salted across several rows."""
    is_hot = F.xxhash64(*TABLE_NAMES) == F.col("_key_hash")
    salt = F.pmod(F.xxhash64(*COLUMN_KEY), F.coalesce("_salts", F.lit(1)))
    columns = detail.join(
        F.broadcast(find_hot_keys(detail, TABLE_NAMES)), is_hot, "left"
    ).select(F.struct(*TABLE_NAMES).alias("names"), salt.alias("part"), *_COLUMN_FIELDS)
    grouped_columns = spread(columns, "names", "part").groupBy("names", "part")
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    return (
        tables.join(F.broadcast(find_hot_keys(detail, TABLE_NAMES)), is_hot, "left")
        .select(
            *tables.columns, F.struct(*TABLE_NAMES).alias("names"), salts.alias("part")
        )
        .join(
            grouped_columns.agg(
                F.collect_list(F.struct(*_COLUMN_FIELDS)).alias("columns")
            ),
            ["names", "part"],
        )
        .drop("names", "part")
    )


def select_evidence_rows(
    requests: DataFrame, summary: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return the affected columns for each `selection`, plus selected tables that have none.

    Columns are attached to tables before the join with the selections, so the much larger set of
    resulting pairs is neither materialized nor shuffled.
    """
    selections = materialize(_get_distinct_selections(requests))
    tables = materialize(_tables(summary, detail))
    top_tables = _select_top_table(
        _match_equivalent_tables(tables, selections.filter("picks"))
    )
    top_tables = materialize(top_tables.select(*_SELECTED_TABLE_FIELDS))
    unranked = selections.filter("NOT picks")
    is_column_subject = F.col("subject") == "columns"
    selected_tables = union_by_name(
        [
            top_tables,
            _filter_matching_pairs(
                _join_on_scope(tables, unranked.filter(~is_column_subject))
            ),
        ]
    )
    tables_with_columns = materialize(_attach_table_columns(tables, detail))
    matches = _filter_matching_pairs(
        _join_on_scope(
            tables_with_columns,
            unranked.filter(is_column_subject | (F.size("asks_about") > 0)),
        )
    )
    profiles = F.transform(
        affected_column_profiles(),
        lambda profile: F.struct(
            *(profile[name].alias(name) for name in _COLUMN_PROFILE_FIELDS)
        ),
    )
    affected_columns = (
        matches.select(
            "selection",
            *_TABLE_FIELDS,
            "columns",
            F.explode(F.array(profiles)).alias("affected"),
        )
        .select("selection", *_TABLE_FIELDS, "affected", F.inline("columns"))
        .filter(F.array_contains("affected", F.struct(*_COLUMN_PROFILE_FIELDS)))
    )
    table_only_rows = selected_tables.filter(F.size(affected_column_profiles()) == 0)
    evidence = union_by_name(
        [affected_columns, join_affected_columns(top_tables, detail), table_only_rows]
    )
    return evidence.select("selection", *_TABLE_FIELDS, *_COLUMN_FIELDS)
