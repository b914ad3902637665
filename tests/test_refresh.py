"""Tests for the nightly refresh job: reruns, failures, targets, and reports on its output."""

import pytest

from stewardry.jobs import JOBS
from stewardry.plans import dashboard, refresh
from stewardry.sources.warehouse import Warehouse
from tests import catalogs
from tests.catalogs import make_record, write_sources
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    stopping_at,
)


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    refresh.daily_metadata_refresh(spark, awkward, "prod", root=root)
    return Warehouse.open(spark, "prod", root)


def test_rerun_only_appends_a_log_row(spark, awkward, tmp_path, caplog):
    first, second = (
        {
            row.table_name: row[2:]
            for row in run(spark, awkward, root=tmp_path).collect()
        }
        for run in [refresh.daily_metadata_refresh] * 2
    )
    assert second == {**first, "ingestion_log": (first["ingestion_log"][0] + 1, None)}
    raw_count = first["raw_metadata"][0]
    silver_count = first["silver_metadata_columns"][0]
    assert f"logged {raw_count} records; Silver holds {silver_count}" in caplog.text
    assert not Warehouse.open(spark, "prod", tmp_path).silver.exists()


def test_silver_table_has_load_timestamp(built):
    assert built.silver.read().filter("_silver_loaded_at IS NULL").isEmpty()


def test_reports_read_last_published_build_until_refresh_completes(spark, tmp_path):
    monday_dir = write_sources(tmp_path / "monday", raw_metadata=[make_record(1)])
    tuesday_dir = write_sources(
        tmp_path / "tuesday", raw_metadata=[make_record(1), make_record(2)]
    )
    refresh.daily_metadata_refresh(spark, monday_dir, root=tmp_path)
    with stopping_at("table_governance_summary"):
        refresh.daily_metadata_refresh(spark, tuesday_dir, root=tmp_path)
    warehouse = Warehouse.open(spark, root=tmp_path)
    assert warehouse.column_detail.read().count() == 2
    assert warehouse.database_summary.read().first().total_columns == 1
    assert dashboard.exec_summary(spark, warehouse.path).first().total_columns == 1
    assert dashboard.column_drilldown(spark, warehouse.path).count() == 1

    refresh.daily_metadata_refresh(spark, tuesday_dir, root=tmp_path, resume=True)
    assert dashboard.exec_summary(spark, warehouse.path).first().total_columns == 2
    assert sorted(row.record_count for row in warehouse.log.read().collect()) == [1, 2]
    assert warehouse.unfinished_run() is None


def test_refresh_loads_valid_workbook_and_rejects_corrupt_workbook(spark, tmp_path):
    content = catalogs.workbook_file(
        [make_record(1), make_record(2, data_steward=None)]
    )
    (tmp_path / "catalog 1.xlsx").write_bytes(content)
    warehouse = refresh.refresh(spark, tmp_path / "catalog 1.xlsx", root=tmp_path)
    log_df = warehouse.log.read().select("source_file", "record_count")
    assert log_df.collect() == [("catalog 1.xlsx", 2)]

    # Simulate a corrupt workbook by truncating a valid one.
    (tmp_path / "cut.xlsx").write_bytes(content[:200])
    with pytest.raises(Exception, match="unreadable workbook"):
        refresh.refresh(spark, tmp_path / "cut.xlsx", root=tmp_path)
    assert warehouse.bronze.read().count() == 2
    assert warehouse.table_summary.read().first().table_completeness_pct == 91.67


def test_warehouse_report_reads_additional_input_from_source_dir(spark, awkward, built):
    diff_df = JOBS["snapshot_diff"](spark, built.path, source_dir=awkward)
    assert_same_rows(diff_df, run_reference_sql(awkward, "snapshot_diff"))


def test_report_raises_on_invalid_input_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither a warehouse"):
        dashboard.exec_summary(spark, str(tmp_path))


def test_drilldown_pushes_down_table_key_filter(spark, awkward, built):
    table_key = "crm.archive.core.moved_3"
    drilldown_df = dashboard.column_drilldown(spark, built.path, table_key)
    assert sorted(row.column_name for row in drilldown_df.collect()) == ["a", "b", "c"]
    assert "EqualTo(logical_table_key" in get_physical_plan(drilldown_df)
    assert dashboard.column_drilldown(spark, built.path, table_key.upper()).isEmpty()
