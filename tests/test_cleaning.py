"""Tests for cleaning raw metadata into Silver records."""

import pytest

from stewardry.operators.silver import to_silver
from tests.catalogs import to_dataframe, make_record

CLEANING_CASES = {
    "column_name": {" id ": "id", "  ": "", None: None},
    "column_desc": {" text ": "text", "": None, "  ": None, "\t": "\t", "\xa0": "\xa0"},
    "security_classification": {
        " highly CONFIDENTIAL ": "Highly Confidential",
        "pii-RESTRICTED": "Pii-restricted",
        "ÉLEVÉ": "Élevé",
        "a  b": "A  B",
        " ": None,
    },
    "pii_flag": {
        " TRUE ": True,
        "y\t": True,
        "No": False,
        "1.0": None,
        "\x01t": None,
        "": None,
    },
    "total_record_count": {
        " 12\n": 12,
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "12.0": None,
        "1e3": None,
        "12,400": None,
        "-": None,
    },
}


def collect_silver_rows(spark, records):
    return (
        to_silver(to_dataframe(spark, "raw_metadata", records))
        .orderBy("column_id")
        .collect()
    )


@pytest.mark.parametrize("field", CLEANING_CASES)
def test_applies_cleaning_rule_for_each_field_type(spark, field):
    records = [
        make_record(i, **{field: text}) for i, text in enumerate(CLEANING_CASES[field])
    ]
    assert [row[field] for row in collect_silver_rows(spark, records)] == list(
        CLEANING_CASES[field].values()
    )


def test_table_key_uses_placeholders_only_for_null_names(spark):
    records = [
        make_record(1, system_name=None, database_name=None, schema_name=None),
        make_record(2, database_name=" "),
        make_record(3, table_name=None),
    ]
    assert [row.logical_table_key for row in collect_silver_rows(spark, records)] == [
        "unknown_system.unknown_database.unknown_schema.orders",
        "crm..core.orders",
        "crm.sales.core",
    ]


def test_drops_null_ids_and_keeps_blank_ids(spark):
    records = [
        make_record(1, column_id=None),
        make_record(2, table_id=None),
        make_record(3, column_id=" "),
    ]
    assert [
        (row.table_id, row.column_id) for row in collect_silver_rows(spark, records)
    ] == [("T3", "")]


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_keeps_min_raw_record_regardless_of_input_order(spark, direction):
    records = [
        make_record(1, column_name="a"),
        make_record(1, column_id=" C1", column_name="z"),
        make_record(1, column_id=" C1", column_name="z", certification_level=None),
    ]
    (row,) = collect_silver_rows(spark, records[::direction])
    assert (row.column_id, row.column_name, row.certification_level) == (
        "C1",
        "z",
        None,
    )
