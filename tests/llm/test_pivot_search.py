import numpy as np
import pytest
from pyspark.sql import functions as F

from stewardry.llm.pivot_search import VectorBlock, build_pivot_table, quantize, top_k
from tests.llm.corpora import sort_rows, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<long>, score string"


def search(spark, rows, k, **options):
    vectors_df = spark.createDataFrame(
        [(*row, "extra") for row in rows], SCHEMA
    ).coalesce(2)
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    return collect_sorted_tuples(
        top_k(build_pivot_table(vectors_df, n_pivots=6), queries_df, k, **options)
    )


@pytest.mark.usefixtures("as_if_large")
def test_top_k_matches_brute_force(spark):
    vectors = np.random.default_rng(0).integers(-4, 5, (60, 3)).tolist()
    vectors += [[2, 2, 2]] * 30 + [
        [0, 0, 0],
        [],
        [7],
        [1, 1, 1, 9],
        [2**31 + 1, 1, 0],
        [2**62, 0, 0],
    ]
    expected = []
    for query_id, query in enumerate(vectors):
        dot_products = (sum(a * b for a, b in zip(query, vector)) for vector in vectors)
        scores = [max(min(product, 2**63 - 1), -(2**63)) for product in dot_products]
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:4], 1)
        ]
    rows = [*enumerate(vectors), (500, None), (501, [9, None, 9]), (None, [9, 9, 9])]
    assert search(spark, rows, 4, block_rows=40) == sort_rows(expected)


def test_returns_all_candidates_including_duplicates_when_fewer_than_k(spark):
    rows = [(1, [1, 0]), (2, [-3, 1]), (2, [-3, 1])]
    assert search(spark, rows, 5) == [(1, 1, 2, -3), (1, 2, 2, -3), (2, 1, 1, -3)]


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], 5) == []


def test_bounds_prune_most_vectors_in_clustered_block():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (20, 16))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-20, 20, (2000, 16))
    distances = np.linalg.norm(vectors[:, None] - centres, axis=2)
    block = VectorBlock(np.arange(2000), vectors, distances)
    ids, _ = block.best(vectors[0], distances[0], 5, None)
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[:5].tolist()
    assert block.evaluated < 300


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None, []]
    vectors_df = spark.createDataFrame(
        list(enumerate(rows)), "id int, embedding array<float>"
    )
    actual = collect_sorted_tuples(vectors_df, "id", quantize(F.col("embedding")))
    assert [vector for _, vector in actual] == [[128, -1], None, None, None, None, []]
