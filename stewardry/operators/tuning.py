"""What-if analysis of how scored fields and tier thresholds affect the catalog's maturity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import array_sum, tier_counts
from stewardry.functions.rounding import (
    to_hundredths,
    mean_table_score,
    percentage,
    divide_half_up,
)
from stewardry.functions.scoring import maturity_tier, mean_row_score
from stewardry.rules import OFFICIAL_RULES, TIERS, Rules
from stewardry.schema import RECORD_FIELDS, TABLE_NAMES

HIGH_THRESHOLDS = (75, 80, 85, 90, 95)
MEDIUM_THRESHOLDS = (40, 50, 60, 70)

# A rule set takes at most 26 rows of five numbers, so this limit keeps the broadcast under 15 MB.
_MOST_BROADCAST_RULE_SETS = 10_000

# Centroids are fixed-point integers with this many units per percent, i.e. four decimal places.
_CENTROID_SCALE = 10_000


def rescore(
    silver: DataFrame, rule_sets: DataFrame, official_rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Compute tier counts for each rule set, and how many tables would leave their official tier.

    Silver is read once regardless of the number of rule sets: it is aggregated to non-null counts
    per table and field, and the rule sets are joined to those counts by field.
    """
    record_fields = F.lit(list(RECORD_FIELDS))
    valid_fields = F.array_intersect("scored_fields", record_fields)
    rule_cols = ("rule_set_id", "field_count", "high_min", "medium_min")
    rule_fields = (
        rule_sets.withColumn("field_count", F.array_size(valid_fields))
        .withColumn("field", F.explode(valid_fields))
        .select(
            *rule_cols,
            (F.array_position(record_fields, F.col("field")) - 1).alias("place"),
        )
    )
    if rule_sets.count() <= _MOST_BROADCAST_RULE_SETS:
        rule_fields = F.broadcast(rule_fields.withColumn("slice", F.lit(0)))
        salt_count = 1
    else:
        # There are only 26 fields to join on, so salt the join key by table for more parallelism.
        salt_count = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rule_fields = rule_fields.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
        )

    column_count = F.count("*")
    official_score = mean_row_score(
        sum(map(F.count, official_rules.scored_fields)), column_count, official_rules
    )
    official_tier = maturity_tier(
        official_score, official_rules.high_min, official_rules.medium_min
    )
    table_cols = (*TABLE_NAMES, "width", "official_tier")
    non_null_counts = (
        silver.groupBy(*TABLE_NAMES)
        .agg(
            F.array(*map(F.count, RECORD_FIELDS)).alias("values"),
            column_count.alias("width"),
            official_tier.alias("official_tier"),
        )
        .withColumn("slice", F.pmod(F.hash(*TABLE_NAMES), salt_count))
        .select(*table_cols, "slice", F.posexplode("values").alias("place", "filled"))
    )

    score = percentage(F.sum("filled"), F.col("width") * F.col("field_count"), 2)
    tier = maturity_tier(
        F.col("table_completeness_pct"), F.col("high_min"), F.col("medium_min")
    )
    return (
        non_null_counts.join(rule_fields, ["place", "slice"])
        .groupBy(*table_cols, *rule_cols)
        .agg(score.alias("table_completeness_pct"))
        .withColumn("maturity_tier", tier)
        .groupBy("rule_set_id", "field_count")
        .agg(
            mean_table_score().alias("avg_completeness_pct"),
            *tier_counts(),
            F.count_if(F.col("maturity_tier") != F.col("official_tier")).alias(
                "changed_tables"
            ),
        )
    )


def sweep_thresholds(
    tables: DataFrame,
    high_mins: Sequence[int] = HIGH_THRESHOLDS,
    medium_mins: Sequence[int] = MEDIUM_THRESHOLDS,
) -> DataFrame:
    """Compute tier counts for each pair of thresholds, using one count per threshold."""
    score = F.col("table_completeness_pct")
    thresholds = sorted({*high_mins, *medium_mins})
    threshold_counts = tables.agg(
        F.count("*").alias("tables"),
        F.map_from_arrays(
            F.lit(thresholds),
            F.array(*(F.count_if(score >= value) for value in thresholds)),
        ).alias("reaching"),
    )
    threshold_pairs = [
        F.struct(F.lit(high).alias("high_min"), F.lit(medium).alias("medium_min"))
        for high, medium in product(high_mins, medium_mins)
        if medium <= high
    ]
    high, at_least_medium = (
        F.col("reaching")[F.col(name)] for name in ("high_min", "medium_min")
    )
    tier_cols = {
        "high_tables": high,
        "medium_tables": at_least_medium - high,
        "low_tables": F.col("tables") - at_least_medium,
    }
    return (
        threshold_counts.select(
            F.inline(F.array(*threshold_pairs)), "tables", "reaching"
        )
        .withColumns(tier_cols)
        .withColumn(
            "largest_tier_pct", percentage(F.greatest(*tier_cols), F.col("tables"))
        )
        .drop("tables", "reaching")
    )


def _get_cluster_bins(histogram: Column, centroids: Column, index: Column) -> Column:
    """Return the bins nearest to centroid `index` of three ascending ones; ties go to the higher."""

    def is_in_cluster(entry: Column) -> Column:
        midpoint_checks = (
            entry["score"] * 2 >= centroids[i] + centroids[i + 1] for i in range(2)
        )
        return sum(check.cast("int") for check in midpoint_checks) == index

    return F.filter(histogram, is_in_cluster)


def fit_thresholds(
    tables: DataFrame, rules: Rules = OFFICIAL_RULES, max_iterations: int = 100
) -> DataFrame:
    """Run k-means (k=3) on the table scores, initialized at the midpoints of the current tiers.

    Scores have two decimals, so any number of tables reduces to a histogram of at most 10,001
    bins. All iterations run on that histogram, using exact integer arithmetic.
    """
    histogram = F.col("histogram")
    score = to_hundredths(F.col("table_completeness_pct")) * (_CENTROID_SCALE // 100)
    entry = F.struct("score", "count", (F.col("score") * F.col("count")).alias("mass"))
    bins = tables.groupBy(score.alias("score")).count()
    histogram_df = bins.agg(F.collect_list(entry).alias("histogram"))

    def build_state(centroids: Column, previous_centroids: Column) -> Column:
        return F.struct(centroids.alias("centres"), previous_centroids.alias("before"))

    def update_state(state: Column, _: Column) -> Column:
        centroids = state["centres"]

        def update_centroid(centroid: Column, index: Column) -> Column:
            cluster_bins = _get_cluster_bins(histogram, centroids, index)
            mean = divide_half_up(
                array_sum(cluster_bins["mass"]), array_sum(cluster_bins["count"])
            )
            return F.coalesce(mean, centroid)

        has_converged = centroids == state["before"]
        return F.when(has_converged, state).otherwise(
            build_state(F.transform(centroids, update_centroid), centroids)
        )

    tier_bounds = (0, rules.medium_min, rules.high_min, 100)
    initial_centroids = [
        round((low + high) / 2 * _CENTROID_SCALE)
        for low, high in zip(tier_bounds, tier_bounds[1:])
    ]
    initial_state = build_state(
        F.lit(initial_centroids).cast("array<bigint>"), F.array().cast("array<bigint>")
    )
    final_centroids = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_iterations)), initial_state, update_state
    )["centres"]

    index = F.col("index")
    centroids = F.col("centres")
    midpoint = (F.col("centre") + F.get(centroids, index - 1)) / (2 * _CENTROID_SCALE)
    return (
        histogram_df.withColumn("centres", final_centroids)
        .select("*", F.posexplode_outer(centroids).alias("index", "centre"))
        .select(
            F.lit(list(reversed(TIERS)))[index].alias("maturity_tier"),
            (F.col("centre") / _CENTROID_SCALE).alias("centre"),
            F.coalesce(midpoint, F.lit(0.0)).alias("proposed_min"),
            array_sum(_get_cluster_bins(histogram, centroids, index)["count"]).alias(
                "table_count"
            ),
        )
    )
