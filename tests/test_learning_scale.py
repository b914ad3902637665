"""Tests that models too large to broadcast predict identically without shuffling every token."""

import pytest
from pyspark.sql import functions as F

from stewardry.learning import labels
from stewardry.operators.lookup import BROADCAST_SETTING
from stewardry.plans import models
from tests.catalogs import make_record, update, write_sources
from tests.support import (
    assert_same_rows,
    measure_max_shuffle_rows,
    get_physical_plan,
    session_settings,
)

TASKS = [
    models.CLASSIFICATION_TASK,
    models.PII_TASK,
    models.SUBDOMAIN_TASK,
]

LOW_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_shared_word_records(spark, task):
    """Build 500 records with rare or null column names and ten shared words in other text fields."""
    row_id = F.col("id")
    columns = {field: F.lit("a b c d e f g h i j") for field in task.fields} | {
        "column_id": row_id.cast("string"),
        "column_name": F.when(
            row_id % 9 > 0, F.format_string("field_%d", row_id % 200)
        ),
        task.label: row_id % 2,
    }
    return spark.range(500, numPartitions=2).withColumns(columns)


@pytest.mark.parametrize("task", TASKS, ids=lambda task: task.label)
def test_only_rare_features_are_shuffled(spark, task):
    records_df = make_shared_word_records(spark, task)
    model = labels.train_label_model(task, records_df)
    with session_settings(spark, LOW_BROADCAST_SETTINGS):
        predictions_df, max_shuffle_rows = measure_max_shuffle_rows(
            lambda: model.suggest(records_df), "clue"
        )
    # Each name yields up to three rare features: full name, numeric token, and name plus flags.
    assert (
        max_shuffle_rows
        <= (2 + bool(task.flags)) * records_df.filter("column_name IS NOT NULL").count()
    )
    assert_same_rows(predictions_df, model.suggest(records_df))


def test_flags_are_counted_once_when_column_name_is_null(spark):
    task = models.CLASSIFICATION_TASK
    null_name_df = make_shared_word_records(spark, task).filter("column_name IS NULL")
    support = {
        row.support
        for row in labels.train_label_model(task, null_name_df).votes.rows.collect()
    }
    assert support == {null_name_df.filter(task.split() == "train").count()}


def test_saved_model_screens_edits_without_shuffling_common_tokens(spark, tmp_path):
    def make_labelled_record(n):
        text_fields = {
            "column_desc": "a b c d e f g h i j",
            "column_name": f"field_{n % 100}",
        }
        return make_record(n, **text_fields, pii_flag=str(n % 2))

    records = map(make_labelled_record, range(500))
    edits = [update(n, 1, make_labelled_record(n)) for n in range(200)]
    source_dir = write_sources(
        tmp_path / "in", raw_metadata=records, metadata_updates=edits
    )

    def screen_edits():
        return models.edit_pii_screening(spark, source_dir, root=tmp_path)

    expected_df = screen_edits()
    with session_settings(spark, LOW_BROADCAST_SETTINGS):
        screened_df, max_shuffle_rows = measure_max_shuffle_rows(screen_edits, "clue")
    assert max_shuffle_rows <= 2 * 200
    assert_same_rows(screened_df, expected_df)


def make_repeated_name_records(spark, task):
    """Build 500 records: 495 share ten names that determine the label; five have unique names."""
    name_id = F.when(F.col("id") < 495, F.col("id") % 10).otherwise(F.col("id"))
    return make_shared_word_records(spark, task).withColumn(
        "column_name", F.format_string("field_%d", name_id)
    )


def test_records_classified_by_frequent_texts_are_not_shuffled(spark):
    records_df = make_repeated_name_records(spark, models.PII_TASK)
    model = labels.train_label_model(models.PII_TASK, records_df)
    predictions_df, max_shuffle_rows = measure_max_shuffle_rows(
        lambda: model.suggest(records_df), "column_id"
    )
    assert max_shuffle_rows == 5
    with session_settings(spark, {BROADCAST_SETTING: "-1"}):
        assert_same_rows(predictions_df, model.suggest(records_df))


def test_scoring_does_not_sort_edits_again(spark, tmp_path):
    labelled_records = [make_record(n, pii_flag="true") for n in range(20)]
    edits = [update(1, 1, make_record(1)), update(2, 2, make_record(1))]
    source_dir = write_sources(
        tmp_path, raw_metadata=labelled_records, metadata_updates=edits
    )
    screened_df = models.edit_pii_screening(spark, source_dir)
    assert "Window" not in get_physical_plan(screened_df)
    assert [row.update_id for row in screened_df.collect()] == [2]


def test_only_low_margin_records_are_scored_per_feature(spark):
    task, row_id = models.SUBDOMAIN_TASK, F.col("id")
    text_columns = {
        field: F.format_string("kind %d", row_id % 2) for field in task.texts
    }
    labelled_df = make_shared_word_records(spark, task).withColumns(
        text_columns | {"term_name": F.lit("")}
    )
    model = labels.train_label_model(task, labelled_df)
    # In two records, the column name predicts one label and three other text fields the other.
    conflicting_name = F.format_string("kind %d", 1 - row_id)
    name = F.when(row_id < 2, conflicting_name).otherwise(F.col("column_name"))
    records_df = labelled_df.withColumn("column_name", name)
    predictions_df, max_shuffle_rows = measure_max_shuffle_rows(
        lambda: model.suggest(records_df), "column_id"
    )
    assert 1 <= max_shuffle_rows <= 2
    assert predictions_df.filter(F.col("suggestion") == task.label_text).count() == 500


def test_newly_trained_model_does_not_recompute_distinct_texts(spark):
    records_df = make_repeated_name_records(spark, models.SUBDOMAIN_TASK)
    model = labels.train_label_model(models.SUBDOMAIN_TASK, records_df)
    predictions_df, max_shuffle_rows = measure_max_shuffle_rows(
        lambda: model.suggest(records_df.repartition(10)), "text"
    )
    # Ten column names, plus one distinct value in each of the four other text fields.
    assert max_shuffle_rows == 14
    with session_settings(spark, {BROADCAST_SETTING: "-1"}):
        assert_same_rows(predictions_df, model.suggest(records_df))
