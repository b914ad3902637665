"""Cluster tables into segments by which governance fields they are missing."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import TABLE_KEY
from stewardry.sources.scratch import materialize, materialize_counting

DEFAULT_NUM_SEGMENTS = 5

# Retry k-means with a new seed if it fails to converge or produces an empty cluster.
_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 1000


def _get_share_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith("_share")]


def _fit_kmeans(points_df: DataFrame, n_segments: int) -> KMeansModel:
    for seed in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=n_segments, weightCol="count", predictionCol="segment", seed=seed
        )
        model = kmeans.setMaxIter(_MAX_ITERATIONS).setTol(0.005).fit(points_df)
        has_converged = model.summary.numIter < _MAX_ITERATIONS
        if has_converged and all(
            model.summary.clusterSizes[: len(model.clusterCenters())]
        ):
            return model
    raise RuntimeError(
        f"no {n_segments} segments settled in {_MAX_INIT_ATTEMPTS} starts; ask for fewer"
    )


def gap_segments(
    silver_df: DataFrame,
    rules: Rules = OFFICIAL_RULES,
    n_segments: int = DEFAULT_NUM_SEGMENTS,
) -> DataFrame:
    """Compute each table's fill rate per scored field and assign a k-means `segment` from them.

    Tables with identical fill rates are clustered as one weighted point. Most tables have few
    columns, so each iteration processes far fewer points than there are tables.
    """
    fill_rates = (
        (F.count(field) / F.count("*")).alias(f"{field}_share")
        for field in rules.scored_fields
    )
    tables_df = materialize(silver_df.groupBy(TABLE_KEY).agg(*fill_rates))
    points_df, point_count = materialize_counting(
        tables_df.groupBy(*_get_share_columns(tables_df)).count()
    )
    if min(point_count, n_segments) < 2:
        return tables_df.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*_get_share_columns(tables_df)))
    model = _fit_kmeans(points_df.withColumn("features", features), n_segments)
    return model.transform(tables_df.withColumn("features", features)).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the table count and mean fill rates for each segment."""
    means = (
        F.avg(share_col).alias(share_col)
        for share_col in _get_share_columns(segmented_df)
    )
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("table_count"), *means
    )
