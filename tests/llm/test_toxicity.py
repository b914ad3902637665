"""Tests for toxicity detection. The toxic examples are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stewardry.llm import queries
from stewardry.llm.toxicity import (
    ToxicityModel,
    score_texts,
    train_toxicity_model,
    predict_toxicity,
)
from stewardry.llm.toxicity_crf import LinearChain, fit_tagger
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_tuples,
    with_edge_case_rows,
)


def test_marginals_match_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, 150)
    transition = 1.7
    offsets = np.array([0, *range(0, 151, 6)])
    expected = []
    for doc_scores in scores.reshape(-1, 6):
        paths = np.array(list(itertools.product((0, 1), repeat=6)))
        weights = np.exp(
            paths @ doc_scores + transition * (paths[:, 1:] * paths[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ paths / weights.sum())
    assert LinearChain(offsets).forward_backward(scores, transition)[
        1
    ] == pytest.approx(expected)


def test_forward_pass_propagates_large_transition_weight_over_long_sequence():
    scores = np.array([30.0] + [-20.0] * 999)
    transition_factor = np.exp(20)
    expected = [np.exp(scores[0])]
    for score in scores[1:]:
        expected.append(
            np.exp(score) * (1 + transition_factor * expected[-1]) / (1 + expected[-1])
        )
    assert LinearChain(np.array([0, 1000])).forward_backward(scores, 20)[
        0
    ] == pytest.approx(expected)


def test_learns_context_dependent_spans_from_word_labels():
    texts, tags = [], []
    for seed, (phrase, label) in zip(
        range(300),
        itertools.cycle([("dim bulb", 1), ("dim light", 0), ("new bulb", 0)]),
    ):
        texts.append(" ".join([*random_text(seed, 3), phrase, *random_text(-seed, 3)]))
        tags += [0, 0, 0, label, label, 0, 0, 0]
    model = ToxicityModel(fit_tagger(texts, tags))
    unseen_texts = pa.array(["Été 😀, DIM bulb!", "a dim light, a new bulb"])
    toxic, non_toxic = score_texts(model, unseen_texts).to_pylist()
    assert toxic["spans"] == [{"start": 7, "end": 15}] and toxic["score"] > 0.7
    assert non_toxic["spans"] == [] and non_toxic["score"] < 0.1


@pytest.fixture(scope="module")
def one_word_model():
    phrases = ["crétöx", "friend"] * 60
    texts = [
        " ".join([*random_text(seed, 2), word, "x"])
        for seed, word in enumerate(phrases)
    ]
    return ToxicityModel(fit_tagger(texts, [0, 0, 1, 0, 0, 0, 0, 0] * 60))


@pytest.mark.parametrize(
    ("before", "word", "after"),
    [
        ("YOU ", "CRÉTÖX", "!!"),
        ("a “", "crétöx", "”"),
        ("«\xa0", "Crétöx", "\xa0»"),
        ("İİ ẞ—", "crétöx", "…😀"),
    ],
)
def test_detects_words_despite_non_ascii_uppercase_and_punctuation(
    one_word_model, before, word, after
):
    (prediction,) = score_texts(
        one_word_model, pa.array([f"{before}{word}{after} x"])
    ).to_pylist()
    assert prediction["spans"] == [{"start": len(before), "end": len(before + word)}]
    assert prediction["score"] > 0.7


def test_invalid_utf8_bytes_act_as_word_separators(spark, one_word_model):
    # The text is corrupted on purpose.
    corrupt_text = F.lit(b"you\xff" + "crétöx x".encode()).cast("string")
    docs_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias("doc_id"), corrupt_text.alias("text")
    )
    (prediction,) = docs_df.select(
        predict_toxicity(F.col("text"), one_word_model)
    ).first()
    assert prediction.spans == [(4, 10)]
    assert not len(
        train_toxicity_model(
            docs_df, docs_df.withColumn("toxic", F.lit(1))
        ).tagger.features
    )


def post(number):
    """Generate a post. Every fourth has words with a shared toxic stem and post-specific suffixes."""
    words = random_text(number, 80)
    if number % 4 == 0:
        words += [f"grumb{suffix}" for suffix in random_text(-number, 3)]
    random.Random(number).shuffle(words)
    return " ".join(words)


@pytest.mark.usefixtures("as_if_large")
def test_stem_learned_from_document_labels_generalizes_to_unseen_texts(spark):
    rows = with_edge_case_rows([post(number) for number in range(200)])
    labels = [(doc_id, int("grumb" in (text or ""))) for doc_id, text in rows]
    labels += [(5, None), (10**6, 1)]
    model = train_toxicity_model(
        documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    long_text = " ".join(random_text(1, 60_000))
    unseen_texts = [
        *map(post, range(200, 260)),
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {post(400)}",
    ]
    predictions_df = documents(spark, list(enumerate(unseen_texts))).withColumn(
        "verdict", predict_toxicity(F.col("text"), model)
    )
    for text, prediction in collect_sorted_tuples(predictions_df, "text", "verdict"):
        assert 0 <= prediction["score"] <= 1
        assert (prediction["score"] >= 0.7) == ("grumb" in (text or ""))
        assert all(
            text[span["start"] :].startswith("grumb") for span in prediction["spans"]
        )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, 1)]])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    docs_df = documents(spark, [(doc_id, post(4 * doc_id)) for doc_id in range(3)])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert score_texts(model, pa.array([post(0)]))[0]["score"].as_py() < 0.1


def test_recall_and_precision_on_held_out_sample_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_sorted_tuples(labelled_df, "predicted", "toxic"), bool
    ).T
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.95
