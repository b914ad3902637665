"""Tests for the physical plan properties needed to scale to large catalogs."""

import re

import pytest
from pyspark.sql import functions as F

from stewardry.jobs import JOBS
from stewardry.operators import gold, silver
from stewardry.plans import refresh
from stewardry.schema import TABLE_KEY
from stewardry.sources import buckets
from stewardry.sources.stored_table import Table
from stewardry.sources.tables import read_table
from stewardry.sources.warehouse import Warehouse
from tests.catalogs import make_record, write_sources
from tests.support import get_physical_plan, session_settings


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_final_plan(df):
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def get_scanned_fields(df):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", get_final_plan(df))
    return set(re.findall(r"(\w+):", schema))


def test_column_scoring_uses_one_shuffle_with_map_side_deduplication(spark, sample):
    raw_df = read_table(spark, sample, "raw_metadata")
    plan = get_final_plan(gold.column_detail(silver.to_silver(raw_df)))
    _, before_shuffle = plan.split("Exchange ")
    assert "partial_min" in before_shuffle
    assert (
        "PushedFilters: [IsNotNull(column_id), IsNotNull(table_id)]" in before_shuffle
    )


@pytest.mark.parametrize("name", ["grain_comparison", "critical_element_gaps"])
def test_report_reusing_silver_scans_extract_once(spark, sample, name):
    assert get_final_plan(JOBS[name](spark, sample)).count("FileScan") == 1


def test_reports_prune_unused_columns(spark, sample, tmp_path):
    assert get_scanned_fields(JOBS["table_id_cardinality"](spark, sample)) == {
        "table_id",
        "column_id",
    }
    refresh.table_governance_summary(spark, sample, root=tmp_path)
    low_maturity_df = JOBS["low_maturity_count"](spark, str(tmp_path / "dev"))
    assert get_scanned_fields(low_maturity_df) == {"maturity_tier"}
    assert "EqualTo(maturity_tier,Low)" in get_final_plan(low_maturity_df)


def test_large_column_detail_is_clustered_by_table_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1000)
    records = [make_record(n, table_name=f"table_{n % 20}") for n in range(200)]
    source_dir = write_sources(tmp_path / "in", raw_metadata=records)
    refresh.grain_reconciliation(spark, source_dir, root=tmp_path)
    (data_path,) = Warehouse.open(spark, root=tmp_path).column_detail.current_paths()
    file_metadata_df = spark.read.parquet(data_path).select(TABLE_KEY, "_metadata.*")
    spans_df = file_metadata_df.groupBy(TABLE_KEY, "file_name").agg(
        F.max("row_index") - F.min("row_index") + 1
    )
    assert [span for _, _, span in spans_df.collect()] == [10] * 20
