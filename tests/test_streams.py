"""Streams must match the batch result regardless of micro-batch boundaries, crashes or restarts."""

import json
from collections import Counter
from unittest.mock import patch

import pytest

from stewardry.jobs import JOBS
from stewardry.sources import buckets
from stewardry.sources.stored_table import Table
from stewardry.sources.warehouse import Warehouse
from stewardry.streaming.runner import Pace
from stewardry.streaming.uploads import stream_bronze_ingest
from tests import catalogs
from tests.catalogs import make_edge_case_tables, append_source_file, make_record
from tests.support import session_settings, stopping_at

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Maps each stream to its source and the first table that a micro-batch writes.
STREAMS = {
    "stream_table_summary": ("raw_metadata", "live_registrations"),
    "stream_silver_upsert": ("metadata_updates", "silver_metadata_columns"),
    "stream_system_kpis": ("metadata_updates", "live_column_flags"),
    "stream_pii_alerts": ("metadata_updates", "unlabeled_pii"),
    "stream_regression_alerts": ("metadata_updates", "emptied_fields"),
    "stream_hourly_changes": ("metadata_updates", "hourly_changes"),
}


@pytest.mark.parametrize("name", ["stream_table_summary", "stream_system_kpis"])
def test_micro_batch_reads_columns_table_once(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(Table, "COMPACTION_SHARE", 100)
    source, columns_table = STREAMS[name]
    tables = make_edge_case_tables()
    for table in {"raw_metadata", source}:
        append_source_file(tmp_path / "in", table, tables[table][:20])
    JOBS[name](spark, str(tmp_path / "in"), root=tmp_path)

    append_source_file(tmp_path / "in", source, tables[source][10:30])
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        JOBS[name](spark, str(tmp_path / "in"), root=tmp_path)
    assert [call.args[0].name for call in read_spy.call_args_list].count(
        columns_table
    ) == 1


def test_superseding_record_removes_column_from_previous_table(spark, tmp_path):
    for table_name in ("second", "first", "third"):
        append_source_file(
            tmp_path, "raw_metadata", [make_record(table_name=table_name)]
        )
    summary = JOBS["stream_table_summary"](spark, str(tmp_path), ONE_FILE_PER_BATCH)
    assert summary.select("table_name", "total_columns").collect() == [("first", 1)]


def test_uploads_are_ingested_and_logged_exactly_once_after_crash(spark, tmp_path):
    files = make_edge_case_tables()["landing_files"]
    append_source_file(tmp_path / "in", "landing_files", files[:2])
    append_source_file(tmp_path / "in", "landing_files", files[2:])

    def run_stream():
        return stream_bronze_ingest(
            spark, str(tmp_path / "in"), ONE_FILE_PER_BATCH, root=tmp_path
        )

    with stopping_at("ingestion_log", skip=1):
        run_stream()
    log = run_stream().collect()
    expected_bronze_counts = {
        "first sheet.XLSX": 150,
        "second.csv": 180,
        "third.JsonL": files[2]["content"].count(b"\n"),
    }
    expected_log_counts = {
        **expected_bronze_counts,
        **{f"empty {i}.csv": 0 for i in range(8)},
    }
    assert sorted(row[:2] for row in log) == sorted(expected_log_counts.items())
    assert all(row.ingested_at for row in log)
    bronze = Warehouse.open(spark, root=tmp_path).bronze.read().collect()
    assert Counter(row.source_file for row in bronze) == expected_bronze_counts


def test_files_in_landing_directory_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing_files"
    landing_dir.mkdir()
    names = ("monday.csv", "tuesday.csv", "wednesday [2].csv")
    for name in names:
        (landing_dir / name).write_bytes(catalogs.csv_file([make_record()]))
        log = stream_bronze_ingest(spark, str(tmp_path), root=tmp_path)
    assert sorted(row[:2] for row in log.collect()) == [(name, 1) for name in names]


def test_ingests_text_files_larger_than_binary_file_limit(spark, tmp_path):
    landing_dir = tmp_path / "landing_files"
    landing_dir.mkdir()
    (landing_dir / "notes.txt").write_text("not an upload format")
    assert stream_bronze_ingest(spark, str(tmp_path), root=tmp_path).isEmpty()

    rows = [
        make_record(number, column_desc=f'line one\nline "{number}"')
        for number in range(120)
    ]
    names = ("week [1] 50%+.CSV", "week {2,3}*.jsonl")
    (landing_dir / names[0]).write_bytes(catalogs.csv_file(rows))
    (landing_dir / names[1]).write_text("\n".join(map(json.dumps, rows)))
    # Synthetic test data: not a valid workbook.
    (landing_dir / "broken.xlsx").write_bytes(b"PK")
    size_limit_keys = (
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    with session_settings(spark, dict.fromkeys(size_limit_keys, "5000")):
        log = stream_bronze_ingest(spark, str(tmp_path), root=tmp_path).collect()

    assert all((landing_dir / name).stat().st_size > 10_000 for name in names)
    assert sorted(row[:2] for row in log) == [
        ("broken.xlsx", 0),
        *((name, 120) for name in names),
    ]
    warehouse = Warehouse.open(spark, root=tmp_path)
    bronze = warehouse.bronze.read().select("source_file", "column_desc").collect()
    assert sorted(bronze) == sorted(
        (name, row["column_desc"]) for name in names for row in rows
    )
    assert warehouse.rejected_uploads.read().select("source_file").collect() == [
        ("broken.xlsx",)
    ]
