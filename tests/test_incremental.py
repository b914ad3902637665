"""Tests that incrementally merging edits into a warehouse matches a full rebuild."""

import pytest

from stewardry.operators import gold, silver
from stewardry.plans import changes, dashboard, refresh
from stewardry.plans.incremental import refresh_incrementally, merge_updates
from stewardry.sources.stored_table import Table
from stewardry.sources.warehouse import Warehouse
from tests.catalogs import (
    to_dataframe,
    make_edge_case_tables,
    make_record,
    update,
    write_sources,
)
from tests.support import assert_same_rows, run_reference_sql, stopping_at


@pytest.fixture
def without_compaction(monkeypatch):
    monkeypatch.setattr(Table, "COMPACTION_SHARE", 1000)


def assert_consistent(warehouse):
    silver_df = warehouse.silver.read()
    profile_df = silver.profile_tables(silver_df)
    summary_df = gold.table_summary(gold.score_tables(silver_df), profile_df)
    assert_same_rows(warehouse.profile.read(), profile_df)
    assert_same_rows(warehouse.column_detail.read(), gold.column_detail(silver_df))
    assert_same_rows(warehouse.table_summary.read(), summary_df)
    assert_same_rows(
        warehouse.database_summary.read(), gold.database_summary(summary_df)
    )


def test_initial_dashboard_build_includes_merged_edits(spark, tmp_path):
    edits = [update(1, 1, make_record(2))]
    source_dir = write_sources(
        tmp_path / "in", raw_metadata=[make_record(1)], metadata_updates=edits
    )
    changes.silver_merge_updates(spark, source_dir, root=tmp_path)
    datasets_df = dashboard.dashboard_refresh(spark, source_dir, root=tmp_path)
    assert datasets_df.filter("dataset = 'exec_summary'").first().check_total == 2


def test_incremental_refresh_is_idempotent_after_interruption(spark, awkward, tmp_path):
    with stopping_at("table_governance_summary", skip=1):
        changes.gold_incremental_refresh(spark, awkward, root=tmp_path)
    for _ in range(2):
        summary_df = changes.gold_incremental_refresh(spark, awkward, root=tmp_path)
        assert_same_rows(
            summary_df, run_reference_sql(awkward, "gold_incremental_refresh")
        )
    rejected_rows = (
        Warehouse.open(spark, root=tmp_path).rejected_updates.read().collect()
    )
    edits = make_edge_case_tables()["metadata_updates"]
    invalid_update_ids = {
        row["update_id"] for row in edits if None in (row["table_id"], row["column_id"])
    }
    assert sorted(row.update_id for row in rejected_rows) == sorted(invalid_update_ids)


@pytest.mark.usefixtures("without_compaction")
def test_writes_only_affected_tables_unless_standard_column_count_changes(
    spark, tmp_path
):
    table_names = ["a", "b", "c", "d", "e", "e"]
    source_dir = write_sources(
        tmp_path / "in",
        raw_metadata=[
            make_record(n, table_name=name) for n, name in enumerate(table_names)
        ],
    )
    refresh.daily_metadata_refresh(spark, source_dir, root=tmp_path)
    warehouse = Warehouse.open(spark, root=tmp_path)

    def apply_edit(label, edit):
        merge_updates(warehouse, to_dataframe(spark, "metadata_updates", [edit]), label)
        refresh_incrementally(warehouse)
        summary_rows = warehouse.table_summary.read().collect()
        return {row.table_name: row.is_structurally_compliant for row in summary_rows}

    compliance_after_delete = apply_edit(
        "drop", update(1, 1, make_record(0), is_deleted=True)
    )
    assert compliance_after_delete == {"b": True, "c": True, "d": True, "e": False}
    assert warehouse.table_summary.written_by("drop").count() == 1
    assert apply_edit("move", update(2, 2, make_record(1, table_name="c"))) == {
        "c": True,
        "d": False,
        "e": True,
    }
    assert_consistent(warehouse)
