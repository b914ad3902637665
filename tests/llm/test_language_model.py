import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stewardry.llm.language_model import fit_weights, score_documents
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    random_text,
    split,
    collect_sorted_tuples,
    with_edge_case_rows,
)


def trigrams(text):
    tokens = ["<START>"] * 2 + split(ascii_lower(text)) + ["<END>"]
    return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]


def make_predictable_text(seed):
    """Generate text in which the preceding words strongly predict the next one."""
    rng = random.Random(seed)
    return " ".join(
        word
        for _ in range(12)
        for word in random_text(rng.randrange(40), 4, vocabulary=60)
    )


@pytest.mark.usefixtures("as_if_large")
def test_scores_match_brute_force_and_beat_unigram_baseline(spark):
    rows = with_edge_case_rows(
        [make_predictable_text(seed).capitalize() for seed in range(120)]
    )
    scores, model = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 != 0, delete_one_in=2
    )

    training = [
        ngram
        for doc_id, text in rows
        if doc_id and doc_id % 4
        for ngram in trigrams(text)
    ]
    ngram_counts = Counter(ngram[offset:] for ngram in training for offset in range(3))
    context_counts = Counter(
        ngram[offset:-1] for ngram in training for offset in range(3)
    )
    n_types = len({ngram[-1] for ngram in training})
    assert (model.n_tokens, model.n_types) == (len(training), n_types)

    def log_probability(ngram):
        probability = 1 / (n_types + 1)
        for weights, offset in zip(model.weights, (2, 1, 0)):
            if context_count := context_counts[ngram[offset:-1]]:
                weight = weights[context_count.bit_length()]
                probability = (
                    weight * ngram_counts[ngram[offset:]] / context_count
                    + (1 - weight) * probability
                )
        return math.log10(probability)

    def brute_force_score(doc_id, text):
        unigram_counts = [ngram_counts[ngram[2:]] for ngram in trigrams(text)]
        baseline = sum(
            math.log10((c + 0.5) / (len(training) + 0.5 * (n_types + 1)))
            for c in unigram_counts
        )
        score = sum(map(log_probability, trigrams(text)))
        return (
            doc_id,
            not (doc_id and doc_id % 4),
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            baseline,
            score,
        )

    actual_rows = collect_sorted_tuples(scores)
    for actual, expected in zip(
        actual_rows, sort_rows(brute_force_score(*row) for row in rows), strict=True
    ):
        assert actual == pytest.approx(expected)
    baseline, score = np.sum([row[-2:] for row in actual_rows if row[1]], axis=0)
    assert score > 0.5 * baseline


def test_all_tokens_are_unknown_without_training_rows(spark):
    scores, _ = score_documents(documents(spark, [(1, "a b")]), F.lit(False), order=1)
    assert collect_sorted_tuples(scores) == [(1, True, 3, 0, 0.0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    scores, model = score_documents(documents(spark, []), F.lit(True), order=1)
    assert (collect_sorted_tuples(scores), model.n_tokens) == ([], 0)


def test_fit_weights_maximizes_held_out_likelihood_per_bucket():
    # The estimate makes 30,000 tokens four times as likely and gives 10,000 zero probability.
    weights = fit_weights(
        np.array([3, 3]), np.array([4.0, 0.0]), np.array([30_000, 10_000])
    )
    assert weights[:5] == pytest.approx([0, 0.5, 0.5, 2 / 3, 2 / 3], abs=1e-3)
