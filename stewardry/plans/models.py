"""ML jobs on the catalog: label prediction, table clustering, and anomaly ranking.

Jobs that persist models accept the options of `Build.start`. They train on the warehouse's Silver
table if it exists, and fall back to the extract otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.learning import anomalies, labels, registry, segments
from stewardry.learning.labels import LabelTask
from stewardry.operators.edits import get_latest_edits
from stewardry.plans.build import Build
from stewardry.plans.layers import resolve_layers, open_layers
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import COLUMN_KEY, TABLE_KEY
from stewardry.sources.scratch import materialize, temporary_scratch
from stewardry.sources.tables import read_table

logger = logging.getLogger(__name__)

_COLUMN_TEXTS = ("column_name", "column_desc", "term_name")

PII_TASK = LabelTask(
    "pii_flag", texts=_COLUMN_TEXTS, flags=(), baseline_key="column_name"
)
CLASSIFICATION_TASK = LabelTask(
    "security_classification",
    texts=_COLUMN_TEXTS,
    flags=("pii_flag", "critical_data_element_flag"),
    baseline_key="column_name",
)
SUBDOMAIN_TASK = LabelTask(
    "term_subdomain",
    texts=(*_COLUMN_TEXTS, "table_name", "table_desc"),
    flags=(),
    baseline_key="term_name",
)


def _train_and_predict(
    build: Build, source_dir: str, task: LabelTask, *extra_cols: str
) -> DataFrame:
    """Train and publish a model, then write its per-column predictions along with `extra_cols`."""
    warehouse = build.warehouse
    output_table = warehouse.table("suggestions", task.label)
    output_cols = (
        *COLUMN_KEY,
        task.label,
        task.baseline_key,
        *extra_cols,
        "suggestion",
        "confidence",
    )
    with temporary_scratch(warehouse.spark):
        records = resolve_layers(warehouse, source_dir).silver_for_reuse(
            *task.fields, *extra_cols
        )
        model = labels.train_label_model(task, records)
        output_table.overwrite(
            model.suggest(records).select(*output_cols, task.split().alias("split"))
        )
        registry.publish_model(
            warehouse, model, labels.evaluate_accuracy(model, output_table.read())
        )
    model_card = registry.get_model_card_table(warehouse, task).read().first()
    logger.info(
        "%s: accuracy %s on %d test rows, baseline %s",
        task.label,
        model_card["test_accuracy"],
        model_card["test_rows"],
        model_card["baseline_accuracy"],
    )
    return output_table.read()


def _build_pii_prediction_columns() -> list[Column]:
    """Derive the PII probability, predicted label and `hidden_risk` flag from the model output."""
    confidence = F.col("confidence")
    probability = F.when(F.col("suggestion") == "true", confidence).otherwise(
        1 - confidence
    )
    is_predicted_pii = probability >= 0.5
    is_unmarked = ~F.col("pii_flag").eqNullSafe(True) & F.isnull(
        "security_classification"
    )
    return [
        probability.alias("pii_probability"),
        is_predicted_pii.alias("predicted_pii"),
        (is_predicted_pii.eqNullSafe(True) & is_unmarked).alias("hidden_risk"),
    ]


def pii_flag_prediction(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Predict the probability that each column contains PII.

    `hidden_risk` marks predicted PII that is neither flagged nor classified, so no rule
    catches it.
    """
    build = Build.start(spark, **options)
    predictions = _train_and_predict(
        build, source_dir, PII_TASK, "security_classification"
    )
    return predictions.select(
        *COLUMN_KEY, "pii_flag", "split", *_build_pii_prediction_columns()
    )


def edit_pii_screening(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Score the records upserted by edits with the saved PII model.

    Trains the model first if the warehouse does not have one.
    """
    build = Build.start(spark, **options)
    if not registry.get_model_card_table(build.warehouse, PII_TASK).exists():
        _train_and_predict(build, source_dir, PII_TASK, "security_classification")
    updates = read_table(spark, source_dir, "metadata_updates")
    output_cols = (*COLUMN_KEY, "update_id", TABLE_KEY, "column_name", "pii_flag")
    required_cols = dict.fromkeys(
        (*output_cols, *PII_TASK.fields, "security_classification")
    )
    # Materialize because scoring scans its input several times, repeating the shuffle each time.
    records = materialize(
        get_latest_edits(updates).filter("NOT is_deleted").select(*required_cols)
    )
    predictions = registry.load(build.warehouse, PII_TASK).suggest(records)
    return predictions.select(*output_cols, *_build_pii_prediction_columns())


def classification_suggestions(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Predict a security classification for each column, training on the labeled columns."""
    predictions = _train_and_predict(
        Build.start(spark, **options), source_dir, CLASSIFICATION_TASK
    )
    suggestion = F.col("suggestion").alias("suggested_classification")
    return predictions.select(
        *COLUMN_KEY, "security_classification", "split", suggestion, "confidence"
    )


def subdomain_suggestions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Predict a business subdomain for each column, training on the labeled columns."""
    predictions = _train_and_predict(
        Build.start(spark, **options), source_dir, SUBDOMAIN_TASK
    )
    suggestion = F.col("suggestion").alias("suggested_subdomain")
    return predictions.select(
        *COLUMN_KEY, "term_subdomain", "split", suggestion, "confidence"
    )


def table_gap_segments(
    spark: SparkSession,
    source_dir: str,
    segment_count: int = segments.DEFAULT_NUM_SEGMENTS,
    **options,
) -> DataFrame:
    """Cluster tables by per-field completeness, and write each segment's size and means."""
    build = Build.start(spark, **options)
    silver = resolve_layers(build.warehouse, source_dir).silver
    segmented = segments.gap_segments(silver, build.rules, segment_count)
    build.warehouse.table("models", "gap_segments").overwrite(
        segments.describe_segments(segmented)
    )
    return segmented


def table_anomaly_ranking(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Rank all tables by how anomalous their size, counts, PII share and completeness are."""
    return anomalies.rank_anomalies(open_layers(spark, folder).silver, rules)
