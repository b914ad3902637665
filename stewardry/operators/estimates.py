"""Approximate aggregations using mergeable sketches, to avoid the shuffle cost of exact results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.cleaning import is_given
from stewardry.functions.clock import utc_date
from stewardry.operators.edits import accepted_edits
from stewardry.operators.silver import clean_registrations, get_registrations
from stewardry.schema import TABLE_KEY

PERCENTILES = (10, 25, 50, 75, 90, 99)

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of each percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def _build_hll_sketch(field: str) -> Column:
    # HLL sketches ignore empty strings, so add a prefix to count them as a distinct value.
    return F.hll_sketch_agg(F.concat(F.lit(":"), field), _HLL_LG_CONFIG_K)


def estimate_catalog_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Estimate an extract's distinct tables, column IDs, column names and stewards per system."""
    fields_by_alias = {
        "approx_tables": TABLE_KEY,
        "approx_column_ids": "column_id",
        "approx_column_names": "column_name",
        "approx_stewards": "data_steward",
    }
    return (
        clean_registrations(get_registrations(raw_df))
        .groupBy("system_name")
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.hll_sketch_estimate(_build_hll_sketch(field)).alias(name)
                for name, field in fields_by_alias.items()
            ),
        )
    )


def estimate_score_quantiles(
    tables_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of table completeness and column count per system."""
    metrics = ["table_completeness_pct", "total_columns"]
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        F.percentile_approx(
            F.col(metric).cast("double"), probabilities, _PERCENTILE_ACCURACY
        )
        for metric in metrics
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        tables_df.groupBy("system_name")
        .agg(
            F.count("*").alias("table_count"),
            *(estimate.alias(metric) for metric, estimate in zip(metrics, estimates)),
        )
        .unpivot(["system_name", "table_count"], metrics, "metric", "estimates")
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("system_name", "metric", "percentile", "table_count", "estimate")
    )


def find_frequent_pii_gaps(detail_df: DataFrame, min_pct: float = 1) -> DataFrame:
    """Return column names that each account for at least `min_pct` percent of PII violations.

    Violations are rare and their column names repeat, so partial aggregation leaves little to
    shuffle. This is as cheap as a sketch and gives exact counts.
    """
    counts_df = (
        detail_df.filter(F.col("pii_non_compliant") & is_given("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("approx_count"))
    )
    return counts_df.withColumn(
        "total_violations", counts_df.agg(F.sum("approx_count")).scalar()
    ).filter(F.col("approx_count") * 100 >= F.col("total_violations") * min_pct)


def estimate_changed_tables(updates_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of edited tables by UTC date.

    The edits are scanned once, and the window aggregates merge one sketch per calendar day.
    """
    daily_df = (
        accepted_edits(updates_df)
        .filter("NOT is_deleted")
        .select("update_id", utc_date("changed_at").alias("change_date"), TABLE_KEY)
        .distinct()
        .groupBy("change_date")
        .agg(
            F.count("*").alias("update_count"),
            _build_hll_sketch(TABLE_KEY).alias("tables"),
        )
    )
    date_window = Window.orderBy(F.unix_date("change_date"))

    def estimate_rolling_count(start_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("tables").over(
            date_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_df.select(
        "change_date",
        "update_count",
        F.hll_sketch_estimate("tables").alias("approx_tables_day"),
        estimate_rolling_count(-6).alias("approx_tables_week"),
        estimate_rolling_count(Window.unboundedPreceding).alias(
            "approx_tables_to_date"
        ),
    )
