"""Check how reports handle ties, nulls and boundary values against hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from stewardry.jobs import JOBS
from stewardry.operators import tuning
from tests.catalogs import START, make_record, update, write_sources
from tests.support import collect_rows

ORDERS = "crm.sales.core.orders"
UNCLASSIFIED_PII = {"pii_flag": "true", "security_classification": None}
HALF_DOCUMENTED = {
    "column_desc": None,
    "data_steward": None,
    "certification_level": None,
}


def plain(value):
    """Convert timestamps to hours since START and round floats to two decimal places."""
    if isinstance(value, datetime):
        return (value - START) / timedelta(hours=1)
    return round(value, 2) if isinstance(value, float) else value


@pytest.fixture
def check(spark, tmp_path):
    def check_job(name, expected, columns="*", **tables):
        result = JOBS[name](spark, write_sources(tmp_path, **tables)).select(
            *columns.split()
        )
        assert Counter(
            tuple(map(plain, row.values())) for row in collect_rows(result)
        ) == Counter(expected)

    return check_job


def make_records(*overrides):
    return [make_record(number, **fields) for number, fields in enumerate(overrides, 1)]


def test_history_breaks_ties_by_update_id_and_closes_version_on_delete(check):
    updates = [
        update(3, 1, make_record(1, data_steward="C")),
        *[update(2, 1, make_record(1, data_steward=" "))] * 2,
        update(1, 2, make_record(1), is_deleted=True),
        update(4, 3, make_record(1)),
        update(5, 3, make_record(2), is_deleted=True),
        update(6, 3, make_record(3, table_id=None)),
    ]
    expected = [
        (1, None, None, 1, False, "Team A", 100),
        (2, 2, 1, 1, False, None, 83.33),
        (3, 3, 1, 2, False, "C", 100),
        (4, 4, 3, None, True, "Team A", 100),
    ]
    columns = "version_no update_id valid_from valid_to is_current data_steward row_completeness_pct"
    check(
        "column_history",
        expected,
        columns,
        raw_metadata=[make_record(1)],
        metadata_updates=updates,
    )


def test_episodes_group_consecutive_violations_and_report_outcome(check):
    states = [
        UNCLASSIFIED_PII,
        {"pii_flag": "true"},
        UNCLASSIFIED_PII,
        {**UNCLASSIFIED_PII, "pii_flag": "?"},
        UNCLASSIFIED_PII,
    ]
    updates = [
        update(hour, hour, make_record(1, **state))
        for hour, state in enumerate(states, 1)
    ]
    updates += [
        update(6, 5, make_record(1, **UNCLASSIFIED_PII), is_deleted=True),
        update(7, 7, make_record(1, **UNCLASSIFIED_PII)),
    ]
    expected = [
        (1, None, 2, "classified", None),
        (2, 3, 4, "unflagged", 3600),
        (3, 5, 5, "deleted", 0),
        (4, 7, None, "open", None),
    ]
    columns = "episode_no opened_at closed_at outcome open_seconds"
    check(
        "pii_violation_episodes",
        expected,
        columns,
        raw_metadata=make_records(UNCLASSIFIED_PII),
        metadata_updates=updates,
    )


def test_snapshot_diff_ignores_reverted_and_formatting_only_updates(check):
    updates = [
        update(1, 1, make_record(1, table_name="moved", data_steward=None)),
        update(2, 1, make_record(2), is_deleted=True),
        update(3, 1, make_record(3), is_deleted=True),
        update(4, 2, make_record(3, pii_flag="N", data_steward=" Team A ")),
        update(5, 1, make_record(4, **HALF_DOCUMENTED)),
        update(6, 1, make_record(5), is_deleted=True),
    ]
    expected = [
        (
            "T1",
            "C1",
            "changed",
            "data_steward,table_name",
            ORDERS,
            "crm.sales.core.moved",
            100,
            83.33,
        ),
        ("T2", "C2", "removed", None, ORDERS, None, 100, None),
        ("T4", "C4", "added", None, None, ORDERS, None, 50),
    ]
    check(
        "snapshot_diff",
        expected,
        raw_metadata=make_records({}, {}, {}),
        metadata_updates=updates,
    )


def test_transitions_match_null_names_and_classify_score_of_fifty_as_medium(check):
    raw = make_records(
        {"table_name": None},
        {"table_name": "b", **HALF_DOCUMENTED},
        {"table_name": "c"},
        {},
    )
    updates = [
        update(1, 1, make_record(1, table_name=None, **HALF_DOCUMENTED)),
        update(2, 1, make_record(2, table_name="b", column_desc=None)),
        update(
            3, 1, make_record(3, table_name="d", table_desc=None, **HALF_DOCUMENTED)
        ),
    ]
    expected = [
        ("High", "Medium", 1, 0, 1),
        ("Medium", "Medium", 1, 1, 0),
        ("High", "Absent", 1, 0, 0),
        ("Absent", "Low", 1, 0, 0),
        ("High", "High", 1, 0, 0),
    ]
    check("maturity_transitions", expected, raw_metadata=raw, metadata_updates=updates)


def test_kpi_trend_includes_updates_at_refresh_time_and_handles_dst(check):
    # START is 02:00 in New York. Because of DST, the next refreshes are 24, 48, 71 and 95 hours later.
    updates = [
        *[update(1, 0, make_record(2, **HALF_DOCUMENTED), late_by=10**6)] * 2,
        update(2, 48, make_record(3, table_name="other", **UNCLASSIFIED_PII)),
        *(
            update(3 + number, 72, make_record(number), is_deleted=True)
            for number in (1, 2, 3)
        ),
    ]
    expected = [
        (date(2026, 3, 6), 1, 1, 2, 75, 50, 50, 0),
        (date(2026, 3, 8), 1, 2, 3, 79.2, 66.7, 66.7, 1),
        (date(2026, 3, 10), 3, 0, 0, None, None, None, 0),
    ]
    check(
        "daily_kpi_trend",
        expected,
        raw_metadata=[make_record(1)],
        metadata_updates=updates,
    )


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_rule_sets_count_distinct_known_fields_and_use_inclusive_thresholds(
    check, monkeypatch, most_broadcast
):
    monkeypatch.setattr(tuning, "_MOST_BROADCAST_RULE_SETS", most_broadcast)
    rule_set_rows = [
        (1, ["pii_flag", "data_steward", "data_steward", None, "Location"], 50, 50),
        (2, ["column_desc", "location", "table_name"], 66.68, 33.34),
        (3, ["unknown"], 90, 50),
    ]
    field_names = ("rule_set_id", "scored_fields", "high_min", "medium_min")
    check(
        "rule_set_maturity",
        [(1, 2, 75, 2, 0, 0, 1), (2, 3, 50, 0, 1, 1, 2)],
        raw_metadata=make_records({}, {"table_name": "other", **HALF_DOCUMENTED}),
        rule_sets=[dict(zip(field_names, row)) for row in rule_set_rows],
    )


def test_lookups_prefer_keys_and_leave_ambiguous_names_unresolved(check):
    raw = make_records(
        {},
        {"schema_name": "raw", **HALF_DOCUMENTED},
        {"table_name": ORDERS},
        {"table_name": "one", **UNCLASSIFIED_PII},
    )
    references = [f" {ORDERS} ", "orders", "one", "ORDERS", "\torders", "", None]
    lookups = [
        {"lookup_id": n, "asked_at": START, "table_ref": ref}
        for n, ref in enumerate(references)
    ]
    expected = [
        (0, "key", 1, ORDERS, 1, 0, 0),
        (1, "name", 2, None, 2, 0, 1),
        (2, "name", 1, "crm.sales.core.one", 1, 1, 0),
        *((number, "none", 0, None, 0, 0, 0) for number in range(3, 7)),
    ]
    check("resolve_table_lookups", expected, raw_metadata=raw, table_lookups=lookups)


def test_steward_scorecard_is_case_sensitive_and_groups_unowned_columns(check):
    raw = make_records(
        {},
        {"table_name": "other", **UNCLASSIFIED_PII},
        {"data_steward": "team a"},
        HALF_DOCUMENTED,
    )
    expected = [
        ("Team A", 2, 2, 91.67, 1, 0),
        ("team a", 1, 1, 100, 0, 0),
        (None, 1, 1, 50, 0, 1),
    ]
    check("steward_scorecard", expected, raw_metadata=raw)


def test_domain_scorecard_groups_tables_by_max_domain_or_null(check):
    raw = make_records(
        {"tag_name": "domain", "tag_value": "Finance"},
        {"tag_name": "domain", "tag_value": "Sales", **UNCLASSIFIED_PII},
        {"table_name": "b", "tag_name": "source", "tag_value": "Sales"},
        {"table_name": "c", "table_desc": None, **HALF_DOCUMENTED},
    )
    expected = [("Sales", 1, 0, 2, 1, 0, 91.7), (None, 2, 1, 2, 0, 1, 66.7)]
    check("domain_scorecard", expected, raw_metadata=raw)


def test_hierarchy_scorecard_merges_null_names_with_placeholders(check):
    raw = make_records(
        {"database_name": None},
        {"database_name": "unknown_database", "schema_name": "raw", **HALF_DOCUMENTED},
    )
    rollup_metrics = (2, 2, 75, 50, 50, 0)
    database = ("crm", "unknown_database")
    expected = [
        ("catalog", None, None, None, *rollup_metrics),
        ("system", "crm", None, None, *rollup_metrics),
        ("database", *database, None, *rollup_metrics),
        ("schema", *database, "core", 1, 1, 100, 100, 100, 0),
        ("schema", *database, "raw", 1, 1, 50, 0, 0, 0),
    ]
    check("hierarchy_scorecard", expected, raw_metadata=raw)


def test_attribute_conflicts_ignore_blanks_and_break_ties_by_code_point(check):
    descriptions = ("a", "Z", "a", "Z", "é", "", None)
    raw = make_records(
        *({"table_desc": text} for text in descriptions),
        {"table_desc": None, "location": "/x"},
    )
    check(
        "table_attribute_conflicts",
        [(ORDERS, "table_desc", 3, "Z", 2, 3)],
        raw_metadata=raw,
    )


def test_id_conflicts_break_frequency_ties_by_minimum_name(check):
    id_name_pairs = [
        ("D1", "sales"),
        ("D1", "Sales"),
        ("D1", None),
        ("D2", "hr"),
        ("D2", ""),
        ("", "x"),
        ("", "y"),
    ]
    raw = make_records(
        *({"database_id": key, "database_name": name} for key, name in id_name_pairs)
    )
    expected = [
        ("database", "D1", "Sales", 1, True),
        ("database", "D1", "sales", 1, False),
    ]
    check("hierarchy_id_conflicts", expected, raw_metadata=raw)


def test_term_label_conflicts_ignore_null_labels(check):
    labels = [
        *(("Email", "Public", "1"), ("Email", "internal", None)),
        *(("Name", None, "true"), ("Name", None, "false")),
        *(
            ("Order", "Public", "0"),
            ("Order", None, None),
            (None, "Public", "1"),
            (None, None, "0"),
        ),
    ]
    raw = make_records(
        *(
            dict(zip(("term_name", "security_classification", "pii_flag"), row))
            for row in labels
        )
    )
    expected = [("Email", 2, 2, "Internal", 1, 0), ("Name", 2, 0, None, 1, 1)]
    check("term_label_conflicts", expected, raw_metadata=raw)


def test_database_repair_ignores_placeholder_names(check):
    id_name_pairs = [
        ("D1", None),
        ("", None),
        ("D1", "b"),
        ("D1", "a"),
        ("", "c"),
        *[("D1", "unknown_database")] * 2,
    ]
    raw = make_records(
        *({"database_id": key, "database_name": name} for key, name in id_name_pairs)
    )
    expected = [("C1", "a", 1, "crm.a.core.orders"), ("C2", None, 0, None)]
    columns = "column_id proposed_database_name support_count repaired_key"
    check("unknown_database_repair", expected, columns, raw_metadata=raw)


def test_steward_suggestions_fall_back_from_table_to_fully_qualified_schema(check):
    assignments = [
        *(("sales", "a", None), ("sales", "b", None), (None, "b", None)),
        *(
            ("sales", "a", "Y"),
            ("sales", "a", "X"),
            ("sales", "c", "Y"),
            (None, "c", "Z"),
        ),
    ]
    raw = make_records(
        *(
            dict(zip(("database_name", "table_name", "data_steward"), row))
            for row in assignments
        )
    )
    expected = [
        ("C1", "X", "table", 1),
        ("C2", "Y", "schema", 2),
        ("C3", None, "none", 0),
    ]
    check(
        "steward_suggestions",
        expected,
        "column_id suggested_steward basis support_count",
        raw_metadata=raw,
    )
