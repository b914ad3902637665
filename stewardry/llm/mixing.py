"""Source mixing to target weights by upsampling and downsampling documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted floor(rate)
times, plus once more if a hash of its id falls below the fractional part of the rate. Sampling is
deterministic, so reruns and task retries give the same result. Documents are not shuffled unless
there are too many sources to broadcast.

Hash-based sampling meets a target only in expectation. When a few long documents cause a source to
miss its target, `choose_seeds` picks a different hash seed for that source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.words import split_on_whitespace
from stewardry.operators.lookup import LookupTable
from stewardry.operators.ordering import with_global_position
from stewardry.sources.scratch import materialize, materialize_with_metrics


def word_count() -> Column:
    """Return the number of words in the `text` column, or 0 for null text."""
    return F.size(split_on_whitespace(F.col("text").cast("string"))).cast("long")


def compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` so planning scans the text only once."""
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Compute `source_size` per `source`. Null sources form one group; null sizes count as 0."""
    total = F.coalesce(F.sum(size), F.lit(0))
    return materialize(docs.groupBy("source").agg(total.alias("source_size")))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a `weight` round-robin, ordering sources by code point with nulls last."""
    weight_index = (F.col("position") - 1) % len(weights)
    ordered = with_global_position(sources, [F.asc_nulls_last("source")])
    return ordered.withColumn(
        "weight", F.lit(list(weights))[weight_index.cast("int")]
    ).drop("position")


def plan_sampling_rates(
    sources: DataFrame, total_share: float = 1.5, max_repeats: float = 2, seed: int = 0
) -> LookupTable:
    """Plan each source's `target` size, sampling `rate` and `seed` from `source_size` and `weight`.

    A budget of `total_share` times the total source size is allocated in proportion to weight. Each
    target is capped at `max_repeats` times its source's size, and the excess is redistributed to
    the other sources by weight. A source with size 0, or a 0 or null weight, has target and rate 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    weighted_sources, total_size = materialize_with_metrics(
        sources.select("source", "source_size", weight.alias("weight")),
        F.sum("source_size"),
    )
    max_target = F.col("source_size") * float(max_repeats)

    def compute_size_per_weight(current_estimate: float) -> float:
        """Return the budget per unit weight, excluding the sources capped at `current_estimate`."""
        is_capped = max_target <= F.col("weight") * current_estimate
        remaining_budget = total_share * (total_size or 0) - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        estimate = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        return weighted_sources.agg(estimate).first()[0] or current_estimate

    size_per_weight = 0.0
    while (next_estimate := compute_size_per_weight(size_per_weight)) > size_per_weight:
        size_per_weight = next_estimate
    target = F.least(max_target, F.col("weight") * size_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    plan = weighted_sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return LookupTable.of(plan.withColumn("seed", F.lit(seed)))


def _copy_count() -> Column:
    """Return the number of copies to emit for a `doc_id`, given its source's `rate` and `seed`."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "seed"), 11) / float(
        1 << 53
    )
    rate = F.coalesce("rate", F.lit(0.0))
    return F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")


def choose_seeds(
    sizes: DataFrame, rates: LookupTable, tolerance: float = 0.01, attempts: int = 32
) -> LookupTable:
    """Return `rates` with the first seed per source that samples within `tolerance` of its target.

    Evaluates `attempts` consecutive seeds, starting at the planned seed, in a single pass over the
    output of `compute_document_sizes`. If none is within tolerance, the closest is used. This only
    biases sampling for a document that makes up a large part of its source: whether it gets the
    extra copy then depends on whether it fits the target. Null sizes count as 0, and sources
    without documents are omitted.
    """
    plan_cols = ("source", "source_size", "target", "rate")
    seeds = F.sequence("seed", F.col("seed") + attempts - 1)
    clamped_error = F.greatest(
        F.abs(F.col("taken") - F.col("target")), F.col("target") * tolerance
    )
    return LookupTable.of(
        rates.join_to(sizes.select("doc_id", "source", "size"), ["source"], ["doc_id"])
        .withColumn("seed", F.explode(seeds))
        .groupBy(*plan_cols, "seed")
        .agg(F.sum(F.col("size") * _copy_count()).alias("taken"))
        .groupBy(*plan_cols)
        .agg(F.min_by("seed", F.struct(clamped_error, "seed")).alias("seed"))
    )


def plan_mix(sizes: DataFrame, weights: Sequence[float]) -> LookupTable:
    """Plan rates and seeds from `compute_document_sizes` output, assigning weights round-robin."""
    sources = assign_weights_round_robin(
        compute_source_sizes(sizes, F.col("size")), weights
    )
    return choose_seeds(sizes, plan_sampling_rates(sources))


def with_copy_counts(docs: DataFrame, rates: LookupTable) -> DataFrame:
    """Return each row as a `document` struct with its source's plan and its number of `copies`.

    Rows with the same `doc_id`, including null, hash to the same value for a given seed. Rows from
    a source without a rate get 0 copies.
    """
    rows = docs.select(F.struct("*").alias("document"), "source", "doc_id")
    docs_with_rates = rates.join_to(rows, ["source"], ["doc_id"], "left")
    return docs_with_rates.select(
        "document", "source_size", "target", "rate", _copy_count().alias("copies")
    )


def mix_sources(docs: DataFrame, rates: LookupTable) -> DataFrame:
    """Emit each row once per copy with a zero-based `copy` index, overwriting any `copy` column."""
    sampled_docs = with_copy_counts(docs, rates).filter("copies > 0")
    copy_index = F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1))
    return (
        sampled_docs.select("document", copy_index.alias("copy"))
        .select(F.col("document").withField("copy", F.col("copy")).alias("row"))
        .select("row.*")
    )
