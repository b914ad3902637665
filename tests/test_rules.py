"""Unit tests for each governance rule, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from stewardry import Rules
from stewardry.functions.rounding import percentage
from stewardry.operators import gold, remediation, silver
from stewardry.rules import BASELINE_MISSING_PCT, GOVERNANCE_FIELDS, STRUCTURAL_FIELDS
from tests.catalogs import to_dataframe, make_record


def build_silver_df(spark, records):
    return silver.to_silver(to_dataframe(spark, "raw_metadata", records))


def make_incomplete_record(record_id, missing_count):
    return make_record(record_id, **dict.fromkeys(GOVERNANCE_FIELDS[:missing_count]))


def test_defines_six_scored_and_seven_structural_fields_without_overlap():
    assert Rules().scored_fields == tuple(BASELINE_MISSING_PCT)
    assert (len(GOVERNANCE_FIELDS), len(STRUCTURAL_FIELDS)) == (6, 7)
    assert not set(GOVERNANCE_FIELDS) & set(STRUCTURAL_FIELDS)


def test_completeness_is_percentage_of_non_null_fields(spark):
    scored_df = gold.with_completeness(
        build_silver_df(spark, [make_incomplete_record(n, n) for n in (0, 2, 6)])
    )
    assert sorted(
        scored_df.select("tier2_filled_count", "row_completeness_pct").collect()
    ) == [
        (0, 0.0),
        (4, pytest.approx(66.6667, abs=1e-4)),
        (6, 100.0),
    ]


def test_only_unclassified_pii_is_non_compliant(spark):
    cases = [
        ("true", None),
        ("true", " "),
        ("true", "Public"),
        ("false", None),
        ("N/A", None),
    ]
    records = [
        make_record(i, pii_flag=flag, security_classification=label)
        for i, (flag, label) in enumerate(cases)
    ]
    flagged_rows = (
        gold.with_flags(build_silver_df(spark, records)).orderBy("column_id").collect()
    )
    assert [row.pii_non_compliant for row in flagged_rows] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_missing_steward_and_certification_are_flagged(spark):
    records = [
        make_record(1),
        make_record(2, data_steward=""),
        make_record(3, certification_level=None),
    ]
    flagged_df = gold.with_flags(build_silver_df(spark, records)).orderBy("column_id")
    assert flagged_df.select("unowned", "uncertified").collect() == [
        (False, False),
        (True, False),
        (False, True),
    ]


def test_tier_lower_bounds_are_inclusive(spark):
    expected_tiers = {
        100.0: "High",
        90.0: "High",
        89.99: "Medium",
        50.0: "Medium",
        49.99: "Low",
        None: "Low",
    }
    scores_df = spark.createDataFrame(
        [(score,) for score in expected_tiers], "table_completeness_pct double"
    )
    assert dict(gold.with_tier(scores_df).collect()) == expected_tiers


def test_tier_is_based_on_rounded_score(spark):
    counts_df = spark.createDataFrame(
        [(14_999, 5_000)], "filled_values long, total_columns long"
    )
    row = gold.with_table_score(counts_df).first()
    assert (row.table_completeness_pct, row.maturity_tier) == (50.0, "Medium")


def test_percentage_rounds_half_up(spark):
    cases = {
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (0, 0): None,
        (5 * 10**12, 6 * 10**12): 83.33,
    }
    ratios_df = spark.createDataFrame(list(cases), "part long, whole long")
    rows = ratios_df.select(percentage(F.col("part"), F.col("whole"), 2)).collect()
    assert [pct for (pct,) in rows] == list(cases.values())


@pytest.mark.parametrize(
    ("widths", "standard"), [([7] * 10 + [2], 7), ([3, 3, 8, 8, 1], 8), ([], None)]
)
def test_standard_column_count_is_largest_mode(spark, widths, standard):
    tables_df = spark.createDataFrame(
        [(width,) for width in widths], "column_count long"
    )
    rows = sorted(silver.with_structural_check(tables_df).collect())
    assert rows == [(width, standard, width == standard) for width in sorted(widths)]


def test_custom_rules_change_score_tier_and_effort(spark):
    rules = Rules.from_json(
        '{"scored_fields": ["location", "data_steward"], "medium_min": 66.67}'
    )
    silver_df = build_silver_df(spark, [make_record(1), make_record(2), make_record(3)])
    table_score = gold.score_tables(silver_df, rules).first()
    assert (table_score.table_completeness_pct, table_score.maturity_tier) == (
        50.0,
        "Low",
    )
    effort = remediation.compute_uplift_effort(silver_df, rules).first()
    assert (effort.next_tier, effort.missing_values, effort.values_to_fill) == (
        "Medium",
        3,
        1,
    )


@pytest.mark.parametrize(
    "settings",
    [{"scored_fields": ()}, {"scored_fields": ("colour",)}, {"medium_min": 95}],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
