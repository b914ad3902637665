"""Resolve the latest catalog edit for each column and compute the resulting changes.

An edit upserts or deletes a whole column record. Edits are ordered by event time, then by id, so
results are unaffected by late arrival or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.scoring import (
    filled_count,
    maturity_tier,
    mean_row_score,
    missing_fields,
    row_score,
    unlabeled_pii,
)
from stewardry.operators.grouping import get_first_per_key
from stewardry.operators.sieve import BloomFilter
from stewardry.operators.silver import (
    clean_registrations,
    get_registrations,
    find_records_missing_ids,
)
from stewardry.operators.skew import join_lookup
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import (
    COLUMN_KEY,
    DELETED_COLUMN,
    RECORD_FIELDS,
    SILVER_FIELDS,
    TABLE_KEY,
    TABLE_NAMES,
)
from stewardry.sources.scratch import materialize_counting

EDIT_ORDER = ["changed_at", "update_id"]

# Metadata columns that record the last edit applied to a stored row.
APPLIED_EDIT_COLUMNS = ["_changed_at", "last_update_id"]


def accepted_edits(updates: DataFrame) -> DataFrame:
    """Return updates that have both ids, cleaned like Silver records but not deduplicated."""
    return clean_registrations(
        get_registrations(updates), keep=[*EDIT_ORDER, "is_deleted"]
    )


def get_rejected_edits(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that are missing an id, with the rejection `reason`."""
    return find_records_missing_ids(updates).distinct()


def get_latest_edits(updates: DataFrame) -> DataFrame:
    """Return the latest accepted edit for each column."""
    return get_first_per_key(
        accepted_edits(updates), COLUMN_KEY, [F.desc(name) for name in EDIT_ORDER]
    )


def to_change_records(updates: DataFrame) -> DataFrame:
    """Build one upsert or delete per edited column, tagged with its edit's timestamp and id."""
    return get_latest_edits(updates).select(
        *SILVER_FIELDS,
        *(
            F.col(source_col).alias(target_col)
            for source_col, target_col in zip(EDIT_ORDER, APPLIED_EDIT_COLUMNS)
        ),
        F.col("is_deleted").alias(DELETED_COLUMN),
    )


def filter_newer_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Keep the changes from `to_change_records` that are newer than any edit applied to their row.

    `target` must include its tombstones, which stop a late, older edit from restoring a deleted row.
    """
    if "last_update_id" not in target.columns:
        return changes
    version = F.struct(*APPLIED_EDIT_COLUMNS)
    applied_versions = target.filter("last_update_id IS NOT NULL").select(
        *COLUMN_KEY, version.alias("applied")
    )
    is_newer = F.isnull("applied") | (version > F.col("applied"))
    return (
        changes.join(applied_versions, COLUMN_KEY, "left")
        .filter(is_newer)
        .select(*changes.columns)
    )


def snapshot_diff(
    silver: DataFrame, updates: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Return the column records that the edits add, remove or change, excluding reverted edits."""

    def with_score(records: DataFrame, exists: Column) -> DataFrame:
        score = row_score(filled_count(rules), rules)
        return records.withColumns({"score": score, "exists": exists})

    before = with_score(silver, F.lit(True)).alias("before")
    after = with_score(get_latest_edits(updates), ~F.col("is_deleted")).alias("after")
    exists_before = F.isnotnull("before.exists")
    exists_after = F.col("after.exists")
    field_diffs = (
        F.expr(f"if(before.{field} <=> after.{field}, NULL, '{field}')")
        for field in RECORD_FIELDS
        if field not in COLUMN_KEY
    )
    change_type = (
        F.when(exists_after & ~exists_before, "added")
        .when(exists_before & ~exists_after, "removed")
        .when(F.col("changed_fields") != "", "changed")
    )
    return (
        after.join(before, COLUMN_KEY, "left")
        .withColumn(
            "changed_fields",
            F.when(exists_before & exists_after, F.concat_ws(",", *field_diffs)),
        )
        .select(
            *COLUMN_KEY,
            change_type.alias("change_type"),
            "changed_fields",
            F.col(f"before.{TABLE_KEY}").alias("key_before"),
            F.when(exists_after, F.col(f"after.{TABLE_KEY}")).alias("key_after"),
            F.col("before.score").alias("completeness_before"),
            F.when(exists_after, F.col("after.score")).alias("completeness_after"),
        )
        .filter("change_type IS NOT NULL")
    )


def maturity_transitions(
    silver: DataFrame, updates: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Count tables by maturity tier before and after the edits, including added and removed tables.

    Each record is flagged as part of the before snapshot, the after snapshot, or both, so a single
    aggregation computes both scores for a table.
    """
    edits = get_latest_edits(updates)
    record_cols = (*TABLE_NAMES, filled_count(rules).alias("filled"))
    edited_keys = edits.select(*COLUMN_KEY, F.lit(True).alias("is_edited"))
    existing_records = silver.join(edited_keys, COLUMN_KEY, "left").select(
        *record_cols, F.lit(True).alias("before"), F.isnull("is_edited").alias("after")
    )
    upserts = edits.filter("NOT is_deleted").select(
        *record_cols, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    snapshots = ("before", "after")
    scores = (
        mean_row_score(
            F.sum(F.when(F.col(snapshot), F.col("filled"))), F.count_if(snapshot), rules
        )
        for snapshot in snapshots
    )
    tiers = (
        F.when(F.isnull(snapshot), "Absent")
        .otherwise(maturity_tier(F.col(snapshot), rules.high_min, rules.medium_min))
        .alias(f"tier_{snapshot}")
        for snapshot in snapshots
    )
    return (
        existing_records.unionByName(upserts)
        .groupBy(*TABLE_NAMES)
        .agg(*(score.alias(snapshot) for snapshot, score in zip(snapshots, scores)))
        .groupBy(*tiers)
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(F.col("after") > F.col("before")).alias("improved_count"),
            F.count_if(F.col("after") < F.col("before")).alias("worsened_count"),
        )
    )


def build_pii_alerts(updates: DataFrame) -> DataFrame:
    """Build one alert per edit that leaves PII unclassified. Supports streaming input."""
    return (
        accepted_edits(updates)
        .filter(~F.col("is_deleted") & unlabeled_pii())
        .select(
            "update_id",
            "changed_at",
            *COLUMN_KEY,
            TABLE_KEY,
            "column_name",
            "data_steward",
        )
        .dropDuplicates(["update_id"])
    )


def find_incomplete_edits(
    updates: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Find edits with empty scored fields, listed in `missing_fields`. Supports streaming input."""
    return (
        accepted_edits(updates)
        .filter(~F.col("is_deleted") & (filled_count(rules) < len(rules.scored_fields)))
        .select(*EDIT_ORDER, *COLUMN_KEY, missing_fields(rules).alias("missing_fields"))
    )


def find_regressions(
    silver: DataFrame, incomplete_edits: DataFrame, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Return one row per populated Silver field that an edit from `find_incomplete_edits` clears."""
    incomplete_edits, edit_count = materialize_counting(incomplete_edits.distinct())
    string_values = (F.col(field).cast("string") for field in rules.scored_fields)
    values_by_field = F.map_from_arrays(
        F.lit(list(rules.scored_fields)), F.array(*string_values)
    )
    candidates = BloomFilter.of(incomplete_edits, COLUMN_KEY).caught(silver)
    existing_values = candidates.select(
        *COLUMN_KEY, TABLE_KEY, values_by_field.alias("values")
    )
    return (
        join_lookup(
            incomplete_edits,
            existing_values,
            COLUMN_KEY,
            ["update_id"],
            "inner",
            edit_count,
        )
        .withColumn("field_name", F.explode(F.split("missing_fields", ",")))
        .withColumn("lost_value", F.col("values")[F.col("field_name")])
        .filter("lost_value IS NOT NULL")
        .select(
            "update_id",
            "field_name",
            "changed_at",
            *COLUMN_KEY,
            TABLE_KEY,
            "lost_value",
        )
    )
