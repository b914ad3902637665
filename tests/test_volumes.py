"""A build's write and shuffle volumes stay small, even if a table's records are not co-located."""

from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stewardry.jobs import JOBS
from stewardry.operators import gold, silver
from stewardry.schema import TABLE_KEY, TABLE_NAMES
from stewardry.sources.scratch import materialize
from tests.catalogs import make_record, write_sources
from tests.support import assert_same_rows, measure_shuffle_bytes

TABLE_COUNT = 100
NAME_BYTES = 1000


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    """Write sources with four columns per table, where table names dominate the record size."""
    names = [f"table_{n}_".ljust(NAME_BYTES, "x") for n in range(TABLE_COUNT)]
    records = [make_record(n, table_name=name) for n, name in enumerate(names * 4)]
    return write_sources(tmp_path_factory.mktemp("long_names"), raw_metadata=records)


@pytest.fixture(scope="module")
def ambiguous(tmp_path_factory):
    """Write every combination of regular, null, empty and dotted names; many table keys collide."""
    parent_names = [
        ("é", None, "", "é.", f"unknown_{level}")
        for level in ("schema", "database", "system")
    ]
    combinations = product(("é", None, "", ".é"), *parent_names)
    records = [
        make_record(n, **dict(zip(TABLE_NAMES, names)))
        for n, names in enumerate(combinations)
    ]
    return write_sources(tmp_path_factory.mktemp("ambiguous"), raw_metadata=records)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_summary_shuffles_keys_without_name_columns(spark, sources):
    records = materialize(JOBS["silver_columns"](spark, sources).coalesce(1))
    structure = materialize(silver.compute_table_structure(records))
    shuffle_bytes = measure_shuffle_bytes(
        lambda: gold.table_summary(gold.score_tables(records), structure)
    )
    # One key per table for the scores, and one for each side of the join.
    assert shuffle_bytes < 3.75 * TABLE_COUNT * NAME_BYTES


def test_profile_shuffles_each_key_once_without_name_columns(spark, sources):
    records = materialize(JOBS["silver_columns"](spark, sources).coalesce(1))
    duplicate_filter = silver.build_duplicate_column_filter(records)
    shuffle_bytes = measure_shuffle_bytes(
        lambda: silver.profile_tables(records, duplicate_filter)
    )
    assert shuffle_bytes < 1.75 * TABLE_COUNT * NAME_BYTES


@pytest.mark.parametrize("sifted", [False, True])
def test_profile_uses_minimum_names_per_key(spark, ambiguous, sifted):
    records = JOBS["silver_columns"](spark, ambiguous)
    profile = silver.profile_tables(
        records, silver.build_duplicate_column_filter(records) if sifted else None
    )
    expected = records.groupBy(TABLE_KEY).agg(
        *(F.min(name).alias(name) for name in TABLE_NAMES)
    )
    assert_same_rows(profile.select(*expected.columns), expected)
