"""Check that the assistant does not scale as O(questions * tables). The chat turns are synthetic."""

import pytest

from stewardry.assistant import selections
from stewardry.operators.skew import HOT_KEY_SETTING
from stewardry.plans.layers import Layers
from tests.catalogs import to_dataframe, make_record
from tests.support import session_settings


def build_selections(spark, *parsed_questions):
    rows = [
        (n, 1, n, True, subject, "count", conditions)
        for n, (subject, conditions) in enumerate(parsed_questions)
    ]
    fields = (
        "question_id",
        "turn",
        "thread",
        "understood",
        "subject",
        "measure",
        "conditions",
    )
    return selections.with_selection(spark.createDataFrame(rows, fields))


@pytest.fixture(scope="module")
def gold(spark):
    """Build the gold layer for 20 databases, each with six `orders` columns, two of them unowned."""
    records = [
        make_record(
            n, database_name=f"db{n % 20}", data_steward=None if n < 40 else "Team A"
        )
        for n in range(120)
    ]
    return Layers(to_dataframe(spark, "raw_metadata", records)).gold_for_reuse()


def test_scope_join_returns_only_tables_matching_all_name_filters(spark, gold):
    requests_df = build_selections(
        spark,
        ("tables", "table_name=orders database_name=db3"),
        (
            "tables",
            "table_name=orders database_name=db4 or database_name=db5 system_name=crm",
        ),
    )
    matched_df = selections._join_on_scope(
        gold[0], selections._get_distinct_selections(requests_df)
    )
    assert sorted(row.database_name for row in matched_df.collect()) == [
        "db3",
        "db4",
        "db5",
    ]


def test_evidence_rows_appear_once_when_hot_keys_are_split(spark, gold):
    requests_df = build_selections(
        spark, ("tables", "database_name=db3 unowned"), ("tables", "database_name=db4")
    )
    with session_settings(spark, {HOT_KEY_SETTING: "2"}):
        rows = selections.select_evidence_rows(requests_df, *gold).collect()
    actual = sorted((row.database_name, row.column_id) for row in rows)
    assert actual == [("db3", "C23"), ("db3", "C3"), ("db4", None)]


def test_equivalent_tables_are_evaluated_once_unless_filtered_by_name(spark, gold):
    requests_df = build_selections(
        spark, ("tables", "unowned"), ("tables", "not database_name=db0")
    )
    rows = selections.select_tables(requests_df, *gold).collect()
    grouped = [
        (row.database_name, row.alike)
        for row in rows
        if row.selection == "tables unowned"
    ]
    ungrouped = {
        row.database_name: row.alike
        for row in rows
        if row.selection != "tables unowned"
    }
    assert grouped == [("db0", 20)]
    assert ungrouped == {f"db{n}": 1 for n in range(1, 20)}
