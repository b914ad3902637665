"""Tests for PII detection. All addresses and numbers are synthetic."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from stewardry.llm.pii import train_pii_network, detect_pii
from stewardry.llm.pii_examples import bootstrap_examples
from stewardry.llm.pii_network import STRIDE, BiLstmCrf, viterbi_decode, tag_texts
from stewardry.llm.pii_patterns import find_pattern_spans
from stewardry.llm.pii_training import (
    fit_network,
    compute_loss_and_gradients,
    init_network,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_tuples,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def network(spark):
    texts = [" ".join(random_text(seed, 200)) for seed in range(20)]
    return train_pii_network(documents(spark, with_edge_case_rows(texts)))


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("😀 a.b@example.org.", [("email", 2, 17)]),
        ("a@b.c_d@e.f x@y", [("email", 0, 5), ("email", 5, 11)]),
        ("me@10.0.0.1", [("email", 0, 11), ("ip", 3, 11)]),
        ("256.1.1.1.1 0001.2.3.255", [("ip", 12, 24)]),
        ("4111 1111-1111 1111, 4111111111111112", [("card", 0, 19)]),
        ("1234 4111111111111111", []),
        ("+1 (555) 010-0199. +1234567 +1234567890123456", [("phone", 0, 17)]),
        pytest.param("@ " + "7" * 200_000 + ".1.1.1", [], id="long run"),
    ],
)
def test_patterns_return_leftmost_matches_that_pass_validation(text, wanted):
    assert find_pattern_spans(text) == wanted


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstmCrf(*(param.astype(float) for param in init_network(3, 2, rng)))
    symbols = rng.integers(0, 9, (7, 4))
    tags = rng.integers(0, 5, (7, 4))
    loss, gradients = compute_loss_and_gradients(network, symbols, tags)
    for name, gradient in gradients._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss_and_gradients(perturbed, symbols, tags)[
            0
        ] - loss == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    paths = np.pad(list(itertools.product(range(5), repeat=6)), ((0, 0), (1, 1)))
    for _ in range(60):
        emissions = rng.normal(-2, 2, (4, 6))
        transitions = rng.normal(0, 1, (5, 5)) + 2 * np.eye(5)
        allowed = rng.random(6) < 0.9
        padded_emissions = np.pad(
            np.where(allowed, emissions, -np.inf), ((1, 0), (1, 1))
        )
        path_scores = padded_emissions[paths, range(8)].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        assert (
            viterbi_decode(emissions, transitions, allowed).tolist()
            == paths[path_scores.argmax()][1:-1].tolist()
        )


def test_exact_match_accuracy_on_held_out_examples(network):
    examples = bootstrap_examples([" ".join(random_text(99, 2000))], count=500, seed=1)
    actual = tag_texts(network, [f"{text} and so on" for text, _ in examples])
    assert (
        np.mean([spans == expected for spans, (_, expected) in zip(actual, examples)])
        > 0.95
    )


def test_spans_are_not_split_at_window_boundaries(network):
    starts = range(STRIDE - 16, STRIDE + 2)
    texts = [
        " ".join(random_text(1, 99))[: start - 1] + " (555) 010-0199 deal"
        for start in starts
    ]
    assert tag_texts(network, texts) == [
        [("phone", start, start + 14)] for start in starts
    ]


@pytest.mark.usefixtures("as_if_large")
def test_combines_pattern_and_network_spans_over_full_documents(spark, network):
    suffix = (
        " é jo@example.org and jo [at] example [dot] org on 2026-03-01 or 555-010-0199."
    )
    texts = [
        suffix,
        suffix,
        " ".join(random_text(5, 150_000)) + suffix,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    for text, spans in collect_sorted_tuples(
        docs_df, "text", detect_pii(F.col("text"), network)
    ):
        actual = [
            (span["kind"], text[span["start"] : span["end"]], span["by_pattern"])
            for span in spans
        ]
        expected = [
            ("email", "jo@example.org", True),
            ("email", "jo [at] example [dot] org", False),
            ("phone", "555-010-0199", False),
        ]
        assert actual == ([] if text in EDGE_CASE_TEXTS else expected)


def test_training_and_detection_handle_empty_input(spark):
    untrained = fit_network([], steps=2)
    assert len(bootstrap_examples([], count=5)) == 5
    assert (
        collect_sorted_tuples(
            documents(spark, []), detect_pii(F.col("text"), untrained)
        )
        == []
    )
