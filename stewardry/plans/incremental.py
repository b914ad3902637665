"""Incremental updates to the Silver and Gold tables between full refreshes.

The stored tables are still scanned, but only rows affected by the edits are aggregated and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.operators import edits, gold, silver
from stewardry.operators.grouping import union_by_name, anti_join_null_safe
from stewardry.operators.sieve import BloomFilter, bloom_semi_join
from stewardry.plans.build import Build, with_load_time
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import COLUMN_KEY, DELETED_COLUMN, TABLE_KEY
from stewardry.session import run_concurrently
from stewardry.sources.scratch import materialize, temporary_scratch
from stewardry.sources.stored_table import Table
from stewardry.sources.warehouse import Warehouse


def merge_updates(warehouse: Warehouse, updates: DataFrame, label: str) -> None:
    """Merge edits into the Silver table and quarantine those with missing ids.

    An edit is ignored unless it is newer than the record's last edit, so the merge is idempotent
    and feeds may overlap or arrive out of order.
    """
    changes = edits.filter_newer_changes(
        edits.to_change_records(updates), warehouse.silver.read(with_deleted=True)
    )
    run_concurrently(
        updates.sparkSession,
        lambda: warehouse.rejected_updates.upsert(
            edits.get_rejected_edits(updates), label
        ),
        lambda: warehouse.silver.upsert(with_load_time(changes), label),
    )


def refresh_incrementally(warehouse: Warehouse, rules: Rules = OFFICIAL_RULES) -> None:
    """Incrementally refresh the table summary and the other stored tables downstream of Silver.

    Only tables that contain or previously contained a changed column are rescored. The summary is
    labelled with the Silver write it reflects and is written last, so after an interruption the
    next run reprocesses the same changes.
    """
    processed_label = warehouse.table_summary.last_label()
    current_label = warehouse.silver.last_label()
    build = Build(warehouse, rules, current_label)
    if processed_label != current_label:
        changes = warehouse.silver.changes_since(processed_label)
        if changes is None:
            build.store_profile()
            build.gold_layer()
        else:
            warehouse.require_rules(rules)
            with temporary_scratch(warehouse.spark):
                _propagate_changes(
                    build, warehouse.silver.read(processed_label), changes
                )
    if warehouse.database_summary.exists():
        build.store_database_summary()


def _get_affected_keys(previous_silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct old and new table keys of the changed columns."""
    old_keys = bloom_semi_join(previous_silver, changes, COLUMN_KEY).select(TABLE_KEY)
    new_keys = changes.filter(~F.col(DELETED_COLUMN)).select(TABLE_KEY)
    return old_keys.union(new_keys).distinct()


def _replace_affected_rows(
    old_rows: DataFrame, affected_keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace the rows for the affected table keys with `new_rows`, keeping all other rows."""
    return union_by_name(
        [old_rows.join(affected_keys, TABLE_KEY, "left_anti"), new_rows]
    )


def _propagate_changes(
    build: Build, previous_silver: DataFrame, changes: DataFrame
) -> None:
    """Propagate Silver changes to the stored downstream tables."""
    warehouse = build.warehouse
    rules = build.rules
    label = build.run_id
    affected_keys = materialize(_get_affected_keys(previous_silver, changes))
    # Bloom filter false positives are dropped after aggregating to one row per table.
    records = BloomFilter.of(affected_keys, [TABLE_KEY]).caught(
        warehouse.silver.read(label)
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return materialize(df.join(affected_keys, TABLE_KEY))

    widths = silver.compute_table_widths(records)
    scores = filter_affected(gold.score_tables(records, rules).join(widths, TABLE_KEY))

    old_summary = warehouse.table_summary.read()
    all_widths = (
        _replace_affected_rows(old_summary, affected_keys, scores)
        .select(TABLE_KEY, "column_count")
        .distinct()
    )
    standard_row = silver.compute_standard_width(all_widths).first()
    standard_width = standard_row and standard_row["standard_column_count"]
    # Every row stores the standard column count, so changing it also rewrites unaffected rows.
    standard_changed = old_summary.filter(
        F.col("standard_column_count") == standard_width
    ).isEmpty()

    def update_table(table: Table, new_rows: DataFrame) -> None:
        old_rows = table.read()
        if standard_changed:
            merged_rows = _replace_affected_rows(old_rows, affected_keys, new_rows)
            table.overwrite(
                silver.with_structural_check(merged_rows, F.lit(standard_width)), label
            )
        else:
            deletes = anti_join_null_safe(
                old_rows.join(affected_keys, TABLE_KEY, "left_semi"),
                new_rows,
                table.key,
            )
            upserts = silver.with_structural_check(new_rows, standard_width)
            table.upsert(
                union_by_name(
                    [deletes.withColumn(DELETED_COLUMN, F.lit(True)), upserts]
                ),
                label,
            )

    if warehouse.column_detail.exists():
        scored = gold.with_flags(gold.with_completeness(changes, rules))
        warehouse.column_detail.upsert(
            scored.select(*gold.DETAIL_FIELDS, DELETED_COLUMN), label
        )
    if warehouse.profile.exists():
        update_table(warehouse.profile, filter_affected(silver.profile_tables(records)))
    if standard_changed:
        warehouse.record_rules(label, rules)
    update_table(warehouse.table_summary, scores)
