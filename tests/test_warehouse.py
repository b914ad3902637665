"""Tests for stored tables and scratch storage."""

from pathlib import Path

import pytest

from stewardry.session import run_concurrently
from stewardry.sources import folders
from stewardry.sources.scratch import materialize, new_scratch_path, temporary_scratch
from stewardry.sources.stored_table import Table
from stewardry.sources.views import publish_views
from stewardry.sources.warehouse import UPSERT_KEYS, Warehouse
from tests.support import session_settings


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a warehouse"), "gold", "things", ["key"])


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def make_changes_df(spark, *changes):
    return spark.createDataFrame(changes, "key string, value int, _deleted boolean")


def test_overwrite_replaces_rows_and_schema_with_snapshot_isolation(spark, table):
    table.overwrite(rows(spark, a=1))
    snapshot_df = table.read()
    table.overwrite(spark.range(2))
    assert table.read().columns == ["id"]
    assert snapshot_df.collect() == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(rows(spark, a=1))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(1).selectExpr("string(raise_error('disk full')) AS key"), "run"
        )
    assert table.read().collect() == [("a", 1)]
    table.overwrite(rows(spark, b=2), "run")
    assert table.read().collect() == [("b", 2)]


def test_files_without_success_marker_are_ignored(spark, table):
    table.overwrite(rows(spark, a=1))
    writer_without_marker = rows(spark, b=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{table.path}/00000002-full-stopped-0")
    assert not table.has("stopped")
    assert table.read().collect() == [("a", 1)]


def test_appends_are_idempotent_per_label(spark, table):
    for label in ("first", "second", "first"):
        table.append(rows(spark, **{label: 1}), label)
    assert sorted(table.read().collect()) == [("first", 1), ("second", 1)]


def test_appends_are_compacted_into_one_directory(spark, table, monkeypatch):
    monkeypatch.setattr(Table, "COMPACTION_COUNT", 2)
    for label in "abccd":
        table.append(rows(spark, **{label: 1}), label)
    assert len(table.current_paths()) == 2
    assert sorted(row.key for row in table.read().collect()) == list("abcd")
    assert table.written_by("c").collect() == [("c", 1)]


def test_appends_never_rewrite_base_or_compacted_data(spark, table, monkeypatch):
    monkeypatch.setattr(Table, "COMPACTION_COUNT", 1)
    table.overwrite(spark.range(100, numPartitions=1))
    for _ in range(4):
        table.append(spark.range(1, numPartitions=1))
    assert [spark.read.parquet(path).count() for path in table.current_paths()] == [
        100,
        2,
        2,
    ]


@pytest.mark.parametrize("compaction_share", [0, 1000])
def test_upserts_apply_in_order(spark, table, monkeypatch, compaction_share):
    monkeypatch.setattr(Table, "COMPACTION_SHARE", compaction_share)
    table.overwrite(rows(spark, a=1, b=1, c=1), "load")
    table.upsert(
        make_changes_df(spark, ("a", 2, False), ("b", 0, True), (None, 2, False)), "one"
    )
    table.upsert(
        make_changes_df(spark, ("a", 0, True), ("b", 3, False), (None, 3, False)), "two"
    )
    table.upsert(make_changes_df(spark, ("c", 9, False)), "one")

    reopened = Table(spark, str(Path(table.path).parents[1]), "gold", "things", ["key"])
    assert dict(reopened.read().collect()) == {"b": 3, "c": 1, None: 3}
    assert dict(reopened.read("one").collect()) == {"a": 2, "c": 1, None: 2}
    assert dict(reopened.read_as_loaded().collect()) == {"a": 1, "b": 1, "c": 1}
    assert reopened.changes_since("load").count() == 3
    assert len(reopened.current_paths()) == (1 if compaction_share == 0 else 3)


def test_table_remains_readable_without_superseded_directories(
    spark, table, monkeypatch
):
    monkeypatch.setattr(Table, "COMPACTION_SHARE", 1000)
    monkeypatch.setattr(Table, "COMPACTION_COUNT", 3)
    table.overwrite(rows(spark, a=0), "earlier")
    table.overwrite(rows(spark, a=1), "load")
    for key in "bcde":
        table.upsert(make_changes_df(spark, (key, 2, False)), key)

    retained_writes = [
        write for write in table.history() if write.path not in table.superseded()
    ]
    assert {write.label for write in retained_writes} == {"load", "d", "e"}
    assert len(table.superseded(keep="c")) == 1
    monkeypatch.setattr(table, "history", lambda: list(retained_writes))
    assert dict(table.read().collect()) == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 2}
    assert table.read_as_loaded().collect() == [("a", 1)]
    assert table.changes_since("d").collect() == [("e", 2, False)]
    assert table.changes_since("load") is None


def test_superseded_run_cannot_resume(spark, table):
    table.overwrite(rows(spark, a=1), "monday")
    table.overwrite(rows(spark, a=2), "tuesday")
    with pytest.raises(RuntimeError, match="cannot resume"):
        table.overwrite(rows(spark, a=1), "monday")


def test_published_views_keep_their_version_until_republished(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "COMPACTION_SHARE", 1000)
    monkeypatch.setitem(UPSERT_KEYS, "things", ["key"])
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    gold_table = warehouse.table("gold", "things")
    gold_table.overwrite(rows(spark, a=1, b=1))
    for value in (1, 2):
        warehouse.log.append(rows(spark, load=value))
    assert publish_views(warehouse, "dev_") == [
        "dev_bronze.ingestion_log",
        "dev_gold.things",
    ]
    assert spark.table("dev_bronze.ingestion_log").count() == 2

    gold_table.upsert(make_changes_df(spark, ("a", 2, False), ("b", 0, True)))
    assert sorted(spark.newSession().table("dev_gold.things").collect()) == [
        ("a", 1),
        ("b", 1),
    ]
    publish_views(warehouse, "dev_")
    assert spark.newSession().table("dev_gold.things").collect() == [("a", 2)]


def test_changes_since_returns_none_across_overwrite(spark, table):
    table.overwrite(rows(spark, a=1), "load")
    table.overwrite(rows(spark, a=2), "reload")
    assert table.changes_since("load") is None
    assert table.changes_since("never written") is None


def test_invalid_operations_raise_errors(spark, table):
    with pytest.raises(LookupError):
        table.read()
    with pytest.raises(ValueError):
        table.overwrite(spark.range(1), "../elsewhere")
    with pytest.raises(ValueError):
        Warehouse.open(spark, "staging")


def test_scratch_tables_use_shared_checkpoint_directory(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ), session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
        assert new_scratch_path(spark) != new_scratch_path(spark)
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
        )


def test_temporary_scratch_deletes_only_tables_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scoped_dfs = [
            materialize(existing_df),
            *run_concurrently(spark, lambda: materialize(existing_df)),
        ]
        files = [file for df in scoped_dfs for file in df.inputFiles()]
        assert all(folders.exists(spark, file) for file in files)
    assert not any(folders.exists(spark, file) for file in files)
    assert existing_df.count() == 3
