"""Anomaly detection that compares each table's profile with its peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.cleaning import is_given
from stewardry.functions.rounding import percentage
from stewardry.functions.scoring import filled_count, mean_row_score
from stewardry.operators.ordering import with_global_position
from stewardry.operators.skew import join_lookup
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import TABLE_KEY
from stewardry.sources.scratch import materialize_counting

# Minimum number of same-named tables in a peer group; other tables use the catalog-wide baseline.
MIN_PEERS = 10

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the spread, in points, so that low-variance groups do not inflate small deviations.
_MIN_SPREAD = 10.0


def _scaled_metrics() -> dict[str, Column]:
    """Scale metrics to whole points: 1 per percentage point, or 100 per factor of 10 for counts."""

    def log_scale(count_col: str) -> Column:
        return F.round(F.log10(F.col(count_col) + 1.0) * 100)

    return {
        "column_count": log_scale("column_count"),
        "total_record_count": log_scale("total_record_count"),
        "invalid_record_count": log_scale("invalid_record_count"),
        "pii_pct": F.round("pii_pct"),
        "completeness_pct": F.round("completeness_pct"),
    }


def rank_anomalies(
    silver_df: DataFrame, rules: Rules = OFFICIAL_RULES, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Rank all table keys by descending anomaly score and report each one's most deviant metric.

    Each metric is converted to a robust z-score using the peer group's median and interquartile
    range; `anomaly_score` is the Euclidean norm of these deviations. Metrics are rounded to whole
    points, so exact quartiles need a histogram of at most a few thousand bins per peer group.
    """
    row_count = F.count("*")
    tables_df, table_count = materialize_counting(
        silver_df.groupBy(TABLE_KEY).agg(
            F.min("table_name").alias("table_name"),
            row_count.alias("column_count"),
            F.max("total_record_count").alias("total_record_count"),
            F.max("invalid_record_count").alias("invalid_record_count"),
            percentage(F.count_if("pii_flag"), row_count, 2).alias("pii_pct"),
            mean_row_score(F.sum(filled_count(rules)), row_count, rules).alias(
                "completeness_pct"
            ),
        )
    )
    metrics = _scaled_metrics()

    def build_peer_stats(peer_group: str) -> Column:
        quartiles = (
            F.percentile(value, [0.25, 0.5, 0.75]).alias(name)
            for name, value in metrics.items()
        )
        return F.struct(
            F.lit(peer_group).alias("peer_group"),
            row_count.alias("peer_count"),
            *quartiles,
        )

    peer_stats_df = (
        tables_df.filter(is_given("table_name"))
        .groupBy("table_name")
        .agg(build_peer_stats("name").alias("norms"))
        .filter(F.col("norms.peer_count") >= min_peers)
    )
    joined_df = join_lookup(
        tables_df, peer_stats_df, ["table_name"], [TABLE_KEY], most_per_key=table_count
    )
    catalog_stats = tables_df.agg(build_peer_stats("catalog")).scalar()
    joined_df = joined_df.withColumn("norms", F.coalesce("norms", catalog_stats))

    deviations = {}
    for name, value in metrics.items():
        q1, median, q3 = (F.col(f"norms.{name}")[index] for index in range(3))
        spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
        deviations[name] = F.zeroifnull((value - median) / spread)
    top_metric = F.greatest(
        *(
            F.struct(
                F.abs(deviation),
                F.lit(name).alias("measure"),
                deviation.alias("deviation"),
            )
            for name, deviation in deviations.items()
        )
    )
    l2_norm = F.sqrt(sum(deviation**2 for deviation in deviations.values()))
    scored_df = joined_df.select(
        *tables_df.columns,
        "norms.peer_group",
        "norms.peer_count",
        F.round(l2_norm, 6).alias("anomaly_score"),
        top_metric["measure"].alias("top_measure"),
        top_metric["deviation"].alias("top_deviation"),
    )
    return with_global_position(scored_df, [F.desc("anomaly_score"), TABLE_KEY])
