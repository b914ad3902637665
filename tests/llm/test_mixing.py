import struct

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from stewardry.llm import mixing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def hash_to_unit_interval(doc_id, seed=0):
    """Hash a document ID and seed to a value between 0 and 1, using xxHash64 as Spark does."""
    id_hash = xxh64_intdigest(struct.pack("<q", doc_id), 42)
    return xxh64_intdigest(struct.pack("<i", seed), id_hash) / 2**64


def plan(spark, sizes, weights=(3, 1, 2), **options):
    sources_df = spark.createDataFrame(
        sizes.items(), "source string, source_size long"
    ).coalesce(1)
    rates = mixing.plan_sampling_rates(
        mixing.assign_weights_round_robin(sources_df, weights), **options
    )
    return dict(collect_sorted_tuples(rates.rows, "source", "target"))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The weights are 3, 1, 2, 3, 1. With a 1,500-word budget, "é" is capped only after "Z" and "b".
    sizes = {"a": 400, None: 290, "é": 260, "Z": 50, "b": 0}
    assert plan(spark, sizes) == {"Z": 100, "a": 440, "b": 0, "é": 520, None: 440}


def test_budget_above_capacity_fills_only_sources_with_nonzero_weight(spark):
    assert plan(spark, {"a": 10, "b": 10}, weights=(1, 0), total_share=5) == {
        "a": 20,
        "b": 0,
    }


@pytest.mark.usefixtures("as_if_large")
def test_mix_approximates_targets_regardless_of_partitioning(spark):
    rows = [(doc_id, "four words of text") for doc_id in range(6000)]
    sources = ["a"] * 500 + ["b"] * 3500 + [None] * 2000
    edge_rows = [*enumerate(EDGE_CASE_TEXTS, 6000), (None, "no id"), (6003, "one")]
    docs_df = documents(
        spark, rows + edge_rows, source=pa.array(sources + ["a"] * len(edge_rows))
    )
    sizes_df = mixing.compute_source_sizes(docs_df, mixing.word_count())
    rates = mixing.plan_sampling_rates(
        mixing.assign_weights_round_robin(sizes_df, (3, 1, 2)), total_share=1
    )

    mixed_df = mixing.mix_sources(docs_df, rates)
    actual = collect_sorted_tuples(mixed_df, "source", "doc_id", "copy", "rate")
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert actual == collect_sorted_tuples(
        mixing.mix_sources(docs_df.repartition(5), rates),
        "source",
        "doc_id",
        "copy",
        "rate",
    )
    # Source "a" is capped at twice its 2,011 words; the other two split the remaining budget 1:2.
    expected_rates = {"a": 2, "b": 19_989 / 3 / 14_000, None: 19_989 * 2 / 3 / 8000}
    assert dict(collect_sorted_tuples(rates.rows, "source", "rate")) == pytest.approx(
        expected_rates
    )
    assert actual == sort_rows(
        (source, doc_id, copy, "extra")
        for (doc_id, _), source in zip(
            rows + edge_rows, sources + ["a"] * len(edge_rows)
        )
        for copy in range(2)
        if copy + hash_to_unit_interval(doc_id or 0) < expected_rates[source]
    )
    assert 4 * len(actual) == pytest.approx(24_011, rel=0.03)


@pytest.mark.usefixtures("as_if_large")
def test_chooses_first_seed_within_tolerance_or_falls_back_to_closest(spark):
    sizes = {
        "uneven": [(doc_id, 5 + doc_id**2) for doc_id in range(40)],
        "many": [(doc_id, doc_id % 50) for doc_id in range(1000, 1400)],
        None: [(100, 900), (101, 60), (101, 60), (102, 7), (103, None)],
        "wordless": [(200, 0), (201, None)],
    }
    rows = [
        (doc_id, source, size)
        for source, doc_sizes in sizes.items()
        for doc_id, size in doc_sizes
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, source string, size long"
    ).coalesce(2)
    sources_df = mixing.compute_source_sizes(docs_df, docs_df["size"]).selectExpr(
        "*", "source_size AS weight"
    )
    rates = mixing.choose_seeds(docs_df, mixing.plan_sampling_rates(sources_df, seed=5))

    def relative_error(source, seed):
        """Return the relative error of the sampled size against its target, 1.5x the source size."""
        doc_sizes = [(doc_id, size or 0) for doc_id, size in sizes[source]]
        target = 1.5 * sum(size for _, size in doc_sizes)
        sampled_size = sum(
            size * (1 + (hash_to_unit_interval(doc_id, seed) < 0.5))
            for doc_id, size in doc_sizes
        )
        return abs(sampled_size - target) / (target or 1)

    chosen_seeds = dict(collect_sorted_tuples(rates.rows, "source", "seed"))
    assert chosen_seeds == {
        source: min(
            range(5, 37), key=lambda seed: max(relative_error(source, seed), 0.01)
        )
        for source in sizes
    }
    assert relative_error("many", chosen_seeds["many"]) <= 0.01
    assert (
        0.01
        < relative_error("uneven", chosen_seeds["uneven"])
        < relative_error("uneven", 5)
    )
