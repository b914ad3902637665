"""Jobs that persist Silver shuffle only duplicated or updated records."""

import pytest
from stewardry.jobs import JOBS
from stewardry.operators import sieve
from stewardry.sources.stored_table import Table
from tests.catalogs import make_record, update, write_sources
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    measure_max_shuffle_rows,
    session_settings,
)

# Maps each job to a field that it should not need to shuffle for every record.
UNSHUFFLED_FIELD_BY_JOB = {
    "gold_incremental_refresh": "table_id",
    "refresh_published_tables": "column_desc",
    "stream_system_kpis": "table_id",
    "refresh_resume_after_stop": "column_desc",
    "daily_metadata_refresh": "column_desc",
    "stream_regression_alerts": "table_id",
    "grain_reconciliation": "column_desc",
    "dashboard_refresh": "column_desc",
    "database_governance_summary": "column_desc",
    "table_governance_summary": "column_desc",
    "table_profile": "column_desc",
    "silver_merge_updates": "table_id",
    "stream_silver_upsert": "table_id",
    "column_governance_detail": "table_id",
    "silver_columns": "table_id",
}


@pytest.fixture(autouse=True)
def as_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(Table, "SIFTING_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    """Write sources with 400 columns in 40 tables, one duplicate and three updates."""
    records = [make_record(n, table_name=f"table_{n // 10}") for n in range(400)]
    updates = [
        update(1, 1, make_record(1, data_steward=None)),
        update(2, 1, make_record(20), is_deleted=True),
        update(3, 1, make_record(400)),
    ]
    return write_sources(
        tmp_path_factory.mktemp("few_repeats"),
        raw_metadata=[*records, make_record(7, column_id=" C7")],
        metadata_updates=updates,
    )


def test_bloom_filter_collisions_do_not_affect_results(spark, awkward, monkeypatch):
    monkeypatch.setattr(sieve, "_MOST_WORDS", 2)
    name = "gold_incremental_refresh"
    assert_same_rows(JOBS[name](spark, awkward), run_reference_sql(awkward, name))


PROFILING_JOBS = [
    "refresh_resume_after_stop",
    "daily_metadata_refresh",
    "grain_reconciliation",
    "dashboard_refresh",
    "database_governance_summary",
    "table_governance_summary",
    "table_profile",
]


@pytest.mark.parametrize("name", PROFILING_JOBS)
def test_profiling_does_not_shuffle_every_column_id(spark, sources, name):
    _, shuffled_rows = measure_max_shuffle_rows(
        lambda: JOBS[name](spark, sources), "column_id"
    )
    assert shuffled_rows <= 10


FILTERING_JOBS = [
    "silver_merge_updates",
    "stream_silver_upsert",
    "column_governance_detail",
    "silver_columns",
]
