import itertools
import random

import numpy as np
import pytest

from stewardry.llm import near_duplicates
from stewardry.llm.minhash import SimilarityConfig, find_collision_groups
from stewardry.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    random_text,
    split,
    collect_sorted_tuples,
    with_edge_case_rows,
)


def brute_force_near_duplicates(rows, shingle_size):
    def build_shingles(text):
        words = tuple(split(ascii_lower(text)))
        return {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles.keys() - {None}, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                key: min_id if label == max_id else label
                for key, label in components.items()
            }
    return sort_rows(
        (key, len(shingles[key]), components[key], components[key] == key)
        for key, _ in rows
    )


def make_corpus():
    """Build exact duplicates, a transitive chain, and variants above and below the threshold."""
    rng = random.Random(0)
    base_words = random_text(1, 120)
    chain_words = random_text(2, 400)
    texts = [" ".join(base_words)] * 30 + [
        "\n".join(base_words).upper(),
        "ONE",
        "two words",
        "two  words",
        "",
    ]
    for seed in range(90):
        variant = list(base_words)
        for word in random_text(1000 + seed, rng.choice([1, 1, 2, 3, 6, 7, 8, 10])):
            variant[rng.randrange(120)] = word
        texts.append(" ".join(variant))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(random_text(3, count)) for count in (81, 101)]
    texts += [" ".join(random_text(4, count)) for count in (80, 101)]
    return with_edge_case_rows(
        texts + [" ".join(random_text(seed, 30, vocabulary=8)) for seed in range(30)]
    )


def collect_duplicate_groups(spark, rows, config):
    groups_df = find_near_duplicate_groups(documents(spark, rows), config)
    return collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    )


def test_groups_match_brute_force(spark):
    assert collect_duplicate_groups(
        spark, make_corpus(), SimilarityConfig()
    ) == brute_force_near_duplicates(make_corpus(), 5)


@pytest.mark.usefixtures("as_if_large")
def test_preserves_edges_when_posting_lists_and_groups_exceed_task_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "LONGEST_LIST", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 30_000)
    assert collect_duplicate_groups(
        spark, make_corpus(), SimilarityConfig(shingle_words=2)
    ) == brute_force_near_duplicates(make_corpus(), 2)


def test_groups_postings_transitively_within_each_posting_list():
    sketches = np.array(
        [[1, 1, 1], [7, 7, 7], [1, 2, 2], [1, 1, 2], [1, 1, 1], [1, 1, 1]]
    )
    list_ids = np.array([5, 5, 5, 5, 6, 6])
    assert find_collision_groups(list_ids, sketches, 2).tolist() == [0, 1, 0, 0, 4, 4]


def test_derives_min_collisions_from_miss_rate():
    assert (
        SimilarityConfig(
            threshold=0.5, coordinates=4, miss_rate=5 / 16
        ).min_collisions()
        == 2
    )
    assert SimilarityConfig(threshold=1).min_collisions() == 64
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(threshold=0.1)
