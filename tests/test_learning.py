"""Tests for label prediction on held-out rows, table clustering, and anomaly ranking."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stewardry.learning import anomalies, labels, registry
from stewardry.operators.silver import to_silver
from stewardry.plans import models
from stewardry.plans.layers import open_layers
from stewardry.rules import GOVERNANCE_FIELDS
from stewardry.sources.warehouse import Warehouse
from tests.catalogs import to_dataframe, make_record, update, write_sources
from tests.support import assert_same_rows, run_reference_sql, collect_rows

# Each entry is (job, task, prediction column, confidence column).
LABEL_JOBS = [
    (models.pii_flag_prediction, models.PII_TASK, "predicted_pii", "pii_probability"),
    (
        models.classification_suggestions,
        models.CLASSIFICATION_TASK,
        "suggested_classification",
        "confidence",
    ),
    (
        models.subdomain_suggestions,
        models.SUBDOMAIN_TASK,
        "suggested_subdomain",
        "confidence",
    ),
]


def lookup_accuracy(rows, task):
    label_counts = defaultdict(Counter)
    for row in rows:
        if row["split"] == "train":
            for key in {row[task.baseline_key], None}:
                label_counts[key][row[task.label]] += 1
    majority_labels = {
        key: min(sorted(counts), key=lambda label: -counts[label])
        for key, counts in label_counts.items()
    }
    test_rows = [row for row in rows if row["split"] == "test"]
    return np.mean(
        [
            majority_labels.get(row[task.baseline_key], majority_labels[None])
            == row[task.label]
            for row in test_rows
        ]
    )


@pytest.mark.parametrize(("job", "task", "suggestion", "certainty"), LABEL_JOBS)
def test_models_match_or_beat_lookup_baseline_on_held_out_rows(
    spark, data_dir, tmp_path, job, task, suggestion, certainty
):
    source_dir = str(data_dir / "sf0.01")
    silver_by_key = {
        (r["table_id"], r["column_id"]): r
        for r in collect_rows(run_reference_sql(source_dir, "silver_columns"))
    }
    rows = [
        silver_by_key.pop((r["table_id"], r["column_id"])) | r
        for r in collect_rows(job(spark, source_dir, root=tmp_path))
    ]
    assert not silver_by_key
    assert all(
        (row["split"] == "unlabelled") == (row[task.label] is None) for row in rows
    )
    assert all(0 <= row[certainty] <= 1 for row in rows)

    split_counts = Counter(row["split"] for row in rows)
    assert (
        0.15
        <= split_counts["test"] / (split_counts["test"] + split_counts["train"])
        <= 0.25
    )
    accuracy = np.mean(
        [row[suggestion] == row[task.label] for row in rows if row["split"] == "test"]
    )
    assert accuracy >= lookup_accuracy(rows, task)

    model_card = (
        registry.get_model_card_table(Warehouse.open(spark, root=tmp_path), task)
        .read()
        .first()
    )
    assert model_card.test_accuracy == pytest.approx(accuracy)
    assert model_card.baseline_accuracy == pytest.approx(lookup_accuracy(rows, task))


@pytest.mark.parametrize(("job", "task", "suggestion", "certainty"), LABEL_JOBS)
def test_predictions_are_null_without_training_labels(
    spark, tmp_path, job, task, suggestion, certainty
):
    source_dir = write_sources(
        tmp_path, raw_metadata=[make_record(**{task.label: None})]
    )
    (row,) = job(spark, source_dir).collect()
    assert (row.split, row[suggestion], row[certainty]) == ("unlabelled", None, None)


def test_single_class_model_predicts_that_class_for_all_rows(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, raw_metadata=[make_record(i) for i in range(10)]
    )
    predictions = models.pii_flag_prediction(spark, source_dir).collect()
    assert {row[4:] for row in predictions} == {(0.0, False, False)}


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    task = models.CLASSIFICATION_TASK
    silver_df = open_layers(spark, sample).silver_for_reuse(*task.fields)
    relabelled_df = silver_df.withColumn(
        task.label,
        F.when(task.split() == "test", "Leaked").otherwise(F.col(task.label)),
    )
    expected_df, actual_df = (
        labels.train_label_model(task, df).suggest(silver_df)
        for df in (silver_df, relabelled_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_saved_model_flags_hidden_risks_and_scores_new_records(spark, tmp_path):
    labelled_records = [
        make_record(n, column_name="email" if n % 2 else "amount", pii_flag=str(n % 2))
        for n in range(60)
    ]
    overrides = {"column_name": "work_email", "column_desc": None, "pii_flag": "N/A"}
    unlabelled_records = [
        make_record(100, **overrides, security_classification=None),
        make_record(101, **overrides),
    ]
    source_dir = write_sources(
        tmp_path / "in", raw_metadata=labelled_records + unlabelled_records
    )
    predictions_df = models.pii_flag_prediction(spark, source_dir, root=tmp_path)
    assert [row.column_id for row in predictions_df.where("hidden_risk").collect()] == [
        "C100"
    ]

    model = registry.load(Warehouse.open(spark, root=tmp_path), models.PII_TASK)
    new_df = to_silver(
        to_dataframe(spark, "raw_metadata", [make_record(column_name="EMAIL 2")])
    )
    assert model.suggest(new_df).first().suggestion == "true"


def test_edit_screening_reuses_saved_model(spark, tmp_path):
    column_names = ("amount", "email")
    labelled_records = [
        make_record(n, column_name=column_names[n % 2], pii_flag=str(n % 2))
        for n in range(60)
    ]
    null_labels = {"pii_flag": None, "security_classification": None}
    edits = [
        update(1, 1, make_record(100, column_name="amount", **null_labels)),
        *[update(2, 2, make_record(100, column_name="work_email", **null_labels))] * 2,
        update(
            3,
            1,
            make_record(101, column_name="net_amount", column_desc=None, **null_labels),
        ),
        update(4, 1, make_record(102, column_name="email"), is_deleted=True),
        update(5, 1, make_record(103, column_name="email", table_id=None)),
    ]
    source_dir = write_sources(
        tmp_path / "in", raw_metadata=labelled_records, metadata_updates=edits
    )
    for _ in range(2):
        screened_rows = models.edit_pii_screening(
            spark, source_dir, root=tmp_path
        ).collect()
        risks = sorted((row.update_id, row.hidden_risk) for row in screened_rows)
        assert risks == [(2, True), (3, False)]
    model_card_table = registry.get_model_card_table(
        Warehouse.open(spark, root=tmp_path), models.PII_TASK
    )
    assert len(model_card_table.history()) == 1


def test_learns_hundreds_of_classes_without_relying_on_baseline_key(spark, tmp_path):
    records = [
        make_record(n, column_name=f"field_{n % 300}", term_subdomain=f"area {n % 300}")
        for n in range(3000)
    ]
    predictions_df = models.subdomain_suggestions(
        spark, write_sources(tmp_path, raw_metadata=records)
    )
    assert predictions_df.where("suggested_subdomain = term_subdomain").count() == 3000


@pytest.mark.parametrize(
    "task", [task for _, task, _, _ in LABEL_JOBS], ids=lambda task: task.label
)
@pytest.mark.parametrize("noise", [0, 3])
def test_accuracy_is_comparable_to_baseline_on_high_cardinality_names(
    spark, task, noise
):
    """Use 5,000 names with ten rows and one label each; `noise` in ten rows get a random label."""
    name_id = F.col("id") % 5000
    num_classes = 2 if task is models.PII_TASK else 7
    is_noise = F.pmod(F.hash("id", F.lit(1)), 10) < noise
    columns = {field: F.lit("same") for field in task.fields} | {
        "column_id": F.col("id").cast("string"),
        "column_name": F.format_string(
            "field_%d_%d", name_id % 70, F.floor(name_id / 70)
        ),
        "term_name": F.format_string("Term %d", name_id),
        task.label: F.pmod(
            F.hash(F.when(is_noise, F.col("id")).otherwise(name_id)), num_classes
        ),
    }
    records_df = spark.range(50_000, numPartitions=4).withColumns(columns)
    model = labels.train_label_model(task, records_df)
    metrics = labels.evaluate_accuracy(
        model, model.suggest(records_df).withColumn("split", task.split())
    ).first()
    assert metrics.test_accuracy >= metrics.baseline_accuracy - 0.02


def test_tables_are_assigned_to_segment_with_nearest_centroid(
    spark, data_dir, tmp_path
):
    source_dir = str(data_dir / "sf0.01")
    tables_pdf = models.table_gap_segments(spark, source_dir, root=tmp_path).toPandas()
    tables_pdf = tables_pdf.set_index("logical_table_key").sort_index()
    silver_pdf = run_reference_sql(source_dir, "silver_columns").to_pandas()
    fill_rates = (
        silver_pdf[list(GOVERNANCE_FIELDS)]
        .notna()
        .groupby(silver_pdf["logical_table_key"])
        .mean()
    )
    assert np.allclose(tables_pdf.drop(columns="segment"), fill_rates)

    centroids = tables_pdf.groupby("segment").mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        fill_rates.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.mean(distances.argmin(axis=1) == tables_pdf["segment"]) >= 0.95

    saved_pdf = (
        Warehouse.open(spark, root=tmp_path)
        .table("models", "gap_segments")
        .read()
        .toPandas()
    )
    saved_pdf = saved_pdf.set_index("segment").sort_index()
    assert saved_pdf.pop("table_count").to_dict() == Counter(tables_pdf["segment"])
    assert np.allclose(saved_pdf, centroids)


@pytest.mark.parametrize("size", [0, 1])
def test_clustering_handles_fewer_tables_than_segments(spark, tmp_path, size):
    source_dir = write_sources(tmp_path, raw_metadata=[make_record()] * size)
    rows = models.table_gap_segments(spark, source_dir).collect()
    assert [row.segment for row in rows] == [0] * size


@pytest.mark.usefixtures("as_on_a_cluster")
def test_peer_group_outliers_rank_first(spark):
    def make_table(name, schema, column_count, **fields):
        fields = {
            "table_name": name,
            "schema_name": schema,
            "total_record_count": "1000",
            **fields,
        }
        return [
            make_record(f"{name}{schema}-{n}", **fields) for n in range(column_count)
        ]

    tables = [
        *(make_table("orders", f"s{n}", 4 + n % 2) for n in range(20)),
        *(make_table("people", f"s{n}", 40, pii_flag="true") for n in range(10)),
        make_table("orders", "wide", 40),
        make_table("orders", "huge", 4, total_record_count=str(2**63 - 1)),
        make_table("people", "unflagged", 40),
        make_table(None, "unnamed", 4, total_record_count="-1"),
    ]
    silver_df = to_silver(to_dataframe(spark, "raw_metadata", sum(tables, [])))
    ranked = anomalies.rank_anomalies(silver_df).orderBy("position").collect()
    assert [row.position for row in ranked] == list(range(1, len(tables) + 1))
    assert {row.logical_table_key: row.top_measure for row in ranked[:3]} == {
        "crm.sales.huge.orders": "total_record_count",
        "crm.sales.unflagged.people": "pii_pct",
        "crm.sales.wide.orders": "column_count",
    }
    assert ranked[3].anomaly_score < 2
    assert {row.table_name: row.peer_group for row in ranked} == {
        "orders": "name",
        "people": "name",
        None: "catalog",
    }
