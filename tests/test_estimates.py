"""Check approximate counts against exact counts, and threshold fitting against plain Python."""

from collections import defaultdict
from datetime import timedelta, timezone
from fractions import Fraction

import pytest

from stewardry.operators import tuning
from stewardry.plans import insights
from tests.support import run_reference_sql, collect_rows


@pytest.fixture(params=["awkward", "large", "empty"])
def folder(request, data_dir):
    if request.param == "large":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(request.param)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def approx_distinct_count(rows, field):
    return pytest.approx(len({row[field] for row in rows} - {None}), rel=0.05, abs=2)


def test_approx_cardinalities_are_within_five_percent(spark, folder):
    fields = ("logical_table_key", "column_id", "column_name", "data_steward")
    cleaned = run_reference_sql(folder, "cleaned_records").select(
        ["place", "system_name", *fields]
    )
    rows_by_system = group_rows(
        (row for row in collect_rows(cleaned) if row["place"]),
        lambda row: row["system_name"],
    )
    estimates = insights.approx_catalog_cardinalities(spark, folder).collect()
    assert {row[0]: row[1:] for row in estimates} == {
        system: (len(rows), *(approx_distinct_count(rows, field) for field in fields))
        for system, rows in rows_by_system.items()
    }


def test_approx_changed_table_counts_are_within_five_percent(spark, folder):
    upserts = [
        row
        for row in collect_rows(run_reference_sql(folder, "accepted_edits"))
        if not row["is_deleted"]
    ]
    rows_by_day = group_rows(
        upserts, lambda row: row["changed_at"].astimezone(timezone.utc).date()
    )

    def count_tables_in_window(end_date, window_days):
        rows = [
            row
            for day in rows_by_day
            if timedelta(0) <= end_date - day < timedelta(window_days)
            for row in rows_by_day[day]
        ]
        return approx_distinct_count(rows, "logical_table_key")

    estimates = insights.approx_changed_tables(spark, folder).collect()
    assert {row[0]: row[1:] for row in estimates} == {
        day: (
            len(rows),
            count_tables_in_window(day, 1),
            count_tables_in_window(day, 7),
            count_tables_in_window(day, 9999),
        )
        for day, rows in rows_by_day.items()
    }


def compute_kmeans_tiers(scores):
    scores = [Fraction(str(score)) for score in scores]
    centroids = [Fraction(25), Fraction(70), Fraction(95)]
    while True:
        clusters = group_rows(
            scores, lambda s: min((2, 1, 0), key=lambda i: abs(s - centroids[i]))
        )
        means = [
            sum(clusters[i]) / len(clusters[i]) if clusters[i] else centroids[i]
            for i in range(3)
        ]
        new_centroids = [
            Fraction(int(mean * 10_000 + Fraction(1, 2)), 10_000) for mean in means
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    lower_bounds = [
        0,
        *((low + high) / 2 for low, high in zip(centroids, centroids[1:])),
    ]
    return [
        (tier, float(centroids[i]), float(lower_bounds[i]), len(clusters[i]))
        for i, tier in enumerate(("Low", "Medium", "High"))
    ]


def test_equidistant_score_is_assigned_to_higher_centroid(spark):
    scores_df = spark.createDataFrame(
        [(47.5,), (82.5,)], "table_completeness_pct double"
    )
    assert tuning.fit_thresholds(scores_df).collect() == [
        ("Low", 25.0, 0.0, 0),
        ("Medium", 47.5, 36.25, 1),
        ("High", 82.5, 65.0, 1),
    ]
