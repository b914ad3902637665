"""Tests for warehouse consistency across nightly refreshes, streaming jobs and partial rebuilds."""

from collections import Counter

import pytest

from stewardry import Rules
from stewardry.plans import changes, checks, dashboard, refresh
from stewardry.sources.warehouse import Warehouse
from stewardry.streaming.edit_feed import stream_system_kpis
from stewardry.streaming.uploads import stream_bronze_ingest
from tests.catalogs import (
    csv_file,
    append_source_file,
    make_record,
    update,
    make_upload,
    write_sources,
)


def extract(base_dir, table_name, column_count):
    records = [make_record(i, table_name=table_name) for i in range(column_count)]
    return write_sources(base_dir / table_name, raw_metadata=records)


def test_streams_dashboard_and_views_reflect_each_nightly_refresh(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    root = tmp_path / "lake"
    upload_row_counts = {}
    for night, column_count in ((1, 5), (2, 9)):
        source_dir = extract(tmp_path, f"night_{night}", column_count)
        refresh.daily_metadata_refresh(
            spark, source_dir, root=root, view_prefix="nights_"
        )
        assert (
            spark.table("nights_gold.column_governance_detail").count() == column_count
        )

        append_source_file(
            feed_dir,
            "metadata_updates",
            [update(night, night, make_record(100 + night))],
        )
        assert (
            stream_system_kpis(spark, str(feed_dir), root=root).first().total_columns
            == column_count + 1
        )

        upload_row_counts[f"{night}.csv"] = night
        append_source_file(
            feed_dir,
            "landing_files",
            [make_upload(f"{night}.csv", csv_file([make_record()] * night))],
        )
        log_rows = stream_bronze_ingest(spark, str(feed_dir), root=root).collect()
        assert sorted(row[:2] for row in log_rows) == list(upload_row_counts.items())
        bronze_rows = Warehouse.open(spark, root=root).bronze.read().collect()
        counts_by_file = Counter(row.source_file for row in bronze_rows)
        assert counts_by_file == {
            "raw_metadata.parquet": column_count,
            f"{night}.csv": night,
        }

        dashboard.dashboard_refresh(spark, source_dir, root=root)
        kpis_df = (
            Warehouse.open(spark, root=root).table("dashboard", "exec_summary").read()
        )
        assert kpis_df.first().total_columns == column_count


def test_partial_rebuild_is_not_mixed_with_previous_build(spark, tmp_path):
    refresh.daily_metadata_refresh(spark, extract(tmp_path, "old", 5), root=tmp_path)
    new_source_dir = extract(tmp_path, "new", 9)
    refresh.table_governance_summary(spark, new_source_dir, root=tmp_path)
    assert dashboard.column_drilldown(spark, str(tmp_path / "dev")).count() == 9
    datasets = dashboard.dashboard_refresh(
        spark, new_source_dir, root=tmp_path
    ).collect()
    assert {("exec_summary", 1, 9), ("column_drilldown", 9, 0)} <= set(datasets)


def test_rejects_rules_that_differ_from_build_rules(spark, tmp_path):
    source_dir = extract(tmp_path, "orders", 1)
    custom_rules = Rules(("location",))
    refresh.table_governance_summary(
        spark, source_dir, root=tmp_path, rules=custom_rules
    )
    assert (
        checks.grain_comparison(spark, str(tmp_path / "dev"), custom_rules).count() == 2
    )
    with pytest.raises(ValueError, match="other rules"):
        checks.grain_comparison(spark, str(tmp_path / "dev"))
    with pytest.raises(ValueError, match="other rules"):
        changes.gold_incremental_refresh(spark, source_dir, root=tmp_path)


@pytest.mark.parametrize("uploaded", [0, 1])
def test_catalog_readers_see_only_latest_refresh(spark, tmp_path, uploaded):
    raw = [
        make_record(1),
        make_record(1),
        make_record(2),
        make_record(3, table_name="other"),
        make_record(4, table_id=None),
    ]
    files = [make_upload("a.csv", csv_file([make_record(9)]))] * uploaded
    source_dir = write_sources(tmp_path / "in", raw_metadata=raw, landing_files=files)
    actual = refresh.refresh_published_tables(
        spark, source_dir, root=tmp_path
    ).collect()
    first_run_counts = {
        ("bronze", "raw_metadata"): (5, None),
        ("silver", "silver_metadata_columns"): (3, None),
        ("silver", "silver_table_profile"): (2, 3),
        ("gold", "column_governance_detail"): (3, None),
        ("gold", "table_governance_summary"): (2, 3),
        ("gold", "database_governance_summary"): (1, 3),
    }
    expected = [(1, *name, *counts) for name, counts in first_run_counts.items()]
    expected += [
        (2, *name, uploaded, total and uploaded)
        for name, (_, total) in first_run_counts.items()
    ]
    assert sorted(actual) == sorted(expected)
    assert Warehouse.open(spark, root=tmp_path).log.read().count() == 1 + uploaded
