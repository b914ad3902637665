"""Catalog history: column versions, PII exposure episodes and KPI trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_columns
from stewardry.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    next_refresh_date,
)
from stewardry.functions.rounding import integer_divide
from stewardry.functions.scoring import filled_count, row_score, unlabeled_pii
from stewardry.functions.windows import Lead, Lag, RunningCount
from stewardry.operators.dashboard import build_kpi_components, build_kpi_columns
from stewardry.operators.edits import EDIT_ORDER, accepted_edits
from stewardry.operators.gold import (
    ADDITIVE_FIELDS,
    build_record_contributions,
    with_table_score,
)
from stewardry.operators.grouping import get_first_per_key, union_by_name
from stewardry.operators.ordering import partition_if_skewed, apply_window_functions
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import COLUMN_KEY, TABLE_KEY, TABLE_NAMES


def _build_column_states(
    silver_df: DataFrame, updates_df: DataFrame, value_cols: Sequence[Column | str]
) -> DataFrame:
    """Union Silver records with deduplicated edits, ready for windows ordered by `EDIT_ORDER`.

    Each column's Silver record has a null timestamp and update ID, so it sorts first.
    """
    edits_df = accepted_edits(updates_df)
    initial_df = silver_df.select(
        *COLUMN_KEY, F.lit(False).alias("is_deleted"), *value_cols
    )
    changes_df = edits_df.select(
        *COLUMN_KEY, *EDIT_ORDER, "is_deleted", *value_cols
    ).distinct()
    return partition_if_skewed(
        union_by_name([changes_df, initial_df]), COLUMN_KEY, EDIT_ORDER, probe=edits_df
    )


def build_column_versions(
    silver_df: DataFrame, updates_df: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Build the SCD Type 2 history of each column record, with a validity interval per version."""
    tracked_cols = (
        TABLE_KEY,
        "data_steward",
        "security_classification",
        "certification_level",
        "pii_flag",
    )
    score = row_score(filled_count(rules), rules).alias("row_completeness_pct")
    is_upsert = ~F.col("is_deleted")
    versions_df = apply_window_functions(
        _build_column_states(silver_df, updates_df, [*tracked_cols, score]),
        COLUMN_KEY,
        EDIT_ORDER,
        valid_to=Lead(F.col("changed_at")),
        version_no=RunningCount(is_upsert),
    )
    return versions_df.filter(is_upsert).select(
        *COLUMN_KEY,
        "version_no",
        "update_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        *tracked_cols,
        "row_completeness_pct",
    )


def find_pii_episodes(silver_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each contiguous period in which a column held unclassified PII, with its `outcome`."""
    status = (
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("violates"), "open")
        .when(F.col("is_classified"), "classified")
        .otherwise("unflagged")
    )
    value_cols = [
        TABLE_KEY,
        unlabeled_pii().alias("violates"),
        F.isnotnull("security_classification").alias("is_classified"),
    ]
    # Skip compliant Silver records, since they cannot open or close an episode.
    states_df = _build_column_states(
        silver_df.filter(unlabeled_pii()), updates_df, value_cols
    ).withColumn("status", status)
    is_open = F.col("status") == "open"
    transitions_df = apply_window_functions(
        states_df, COLUMN_KEY, EDIT_ORDER, was_open=Lag(is_open)
    ).filter(is_open != F.col("was_open").eqNullSafe(True))
    episodes_df = apply_window_functions(
        transitions_df,
        COLUMN_KEY,
        EDIT_ORDER,
        closed_at=Lead(F.col("changed_at")),
        outcome=Lead(F.col("status")),
        episode_no=RunningCount(is_open),
    )
    return episodes_df.filter(is_open).select(
        *COLUMN_KEY,
        "episode_no",
        TABLE_KEY,
        F.col("changed_at").alias("opened_at"),
        "closed_at",
        F.coalesce("outcome", "status").alias("outcome"),
        integer_divide(
            micros_between("changed_at", "closed_at"), F.lit(MICROS_PER_SECOND)
        ).alias("open_seconds"),
    )


def _build_validity_intervals(
    silver_df: DataFrame, edits_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return each version visible to a refresh, valid from refresh date `comes` until `goes`.

    Only the latest edit per column and refresh is kept, so the number of refresh dates bounds
    the size of each window partition.
    """
    record_cols = [
        *TABLE_NAMES,
        *(expr.alias(name) for name, expr in build_record_contributions(rules).items()),
    ]
    latest_first = [F.desc(name) for name in EDIT_ORDER]
    latest_edits_df = get_first_per_key(
        edits_df, [*COLUMN_KEY, "refresh_date"], latest_first
    )
    valid_to = F.lead("refresh_date").over(
        Window.partitionBy(*COLUMN_KEY).orderBy("refresh_date")
    )
    intervals_df = (
        latest_edits_df.select(
            *record_cols,
            "is_deleted",
            F.col("refresh_date").alias("comes"),
            valid_to.alias("goes"),
        )
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )
    first_edit_df = edits_df.groupBy(*COLUMN_KEY).agg(
        F.min("refresh_date").alias("goes")
    )
    return union_by_name(
        [
            intervals_df,
            silver_df.join(first_edit_df, COLUMN_KEY, "left").select(
                *record_cols, "goes"
            ),
        ]
    )


def compute_kpi_trend(
    silver_df: DataFrame, updates_df: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Compute the KPIs as of each nightly refresh that has edits.

    KPIs are computed incrementally instead of rebuilding the catalog per refresh. A record is
    added to its table's totals when it becomes valid and retracted when it expires. Running sums
    give each table's score on the dates it changes, and the score deltas accumulate into the KPIs.
    Each window partition has at most one row per refresh date. A null date represents the
    initial extract.
    """
    refresh_date = next_refresh_date(F.col("changed_at"))
    edits_df = accepted_edits(updates_df).withColumn("refresh_date", refresh_date)
    signed_events = F.stack(F.lit(2), "comes", F.lit(1), "goes", F.lit(-1)).alias(
        "refresh_date", "sign"
    )
    table_deltas_df = (
        _build_validity_intervals(silver_df, edits_df, rules)
        .select(*TABLE_NAMES, *ADDITIVE_FIELDS, signed_events)
        .filter("sign = 1 OR refresh_date IS NOT NULL")
        .groupBy(*TABLE_NAMES, "refresh_date")
        .agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(name)
                for name in ADDITIVE_FIELDS
            )
        )
    )

    table_window = Window.partitionBy(*TABLE_NAMES).orderBy("refresh_date")
    running_totals_df = table_deltas_df.withColumns(
        {name: F.sum(name).over(table_window) for name in ADDITIVE_FIELDS}
    )
    kpi_components = {
        name: F.when(F.col("total_columns") > 0, component).otherwise(0)
        for name, component in build_kpi_components().items()
    }
    kpi_deltas_df = with_table_score(running_totals_df, rules).select(
        "refresh_date",
        *(
            (component - F.lag(component, 1, 0).over(table_window)).alias(name)
            for name, component in kpi_components.items()
        ),
    )

    update_counts_df = edits_df.groupBy("refresh_date").agg(
        F.count_distinct("update_id").alias("update_count")
    )
    date_window = Window.orderBy("refresh_date")
    return (
        union_by_name([kpi_deltas_df, update_counts_df])
        .groupBy("refresh_date")
        .agg(*sum_columns("update_count", *kpi_components))
        .withColumns({name: F.sum(name).over(date_window) for name in kpi_components})
        .filter("refresh_date IS NOT NULL")
        .select("refresh_date", "update_count", *build_kpi_columns())
    )
