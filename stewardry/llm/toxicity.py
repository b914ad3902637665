"""Document-level toxicity scores and toxic spans from a conditional random field (CRF).

The CRF is trained on a bounded sample and shipped to the executors, which tag every word of every
text. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stewardry.llm import arrays
from stewardry.llm.tables import sample_by_doc_id, fetch_sample
from stewardry.llm.toxicity_crf import (
    CrfTagger,
    fit_tagger,
    minimize_lbfgs,
    tokenize_for_tagging,
)
from stewardry.llm.toxicity_labels import tag_passages
from stewardry.llm.words import iter_text_slices

REJECT_THRESHOLD = 0.7

# Ignore words below this probability; otherwise any sufficiently long text would score as toxic.
_SUSPECT_THRESHOLD = 0.25
# Before calibration, a single high-confidence toxic word is enough to flag a document.
_DEFAULT_WEIGHTS = (-5.0, 4.0, 3.0, 0.0)
_BYTES_PER_BATCH = 2 << 20
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: CrfTagger
    score_weights: tuple[float, ...] = _DEFAULT_WEIGHTS


def _document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one feature vector per document.

    Each holds an intercept and the log1p of the expected toxic word count, the toxicity evidence
    (the sum of -log(1 - p)) and the total word count.
    """
    suspect_probs = np.where(
        marginals >= _SUSPECT_THRESHOLD, np.minimum(marginals, 1 - 1e-9), 0
    )
    sums = (
        arrays.reduce_sequences(np.add, values, offsets)
        for values in (suspect_probs, -np.log1p(-suspect_probs))
    )
    return np.stack(
        [np.ones(len(offsets) - 1), *np.log1p([*sums, np.diff(offsets)])], axis=1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(
    tagger: CrfTagger, texts: pa.Array, is_toxic: np.ndarray
) -> ToxicityModel:
    """Fit the score weights to the document labels, with L2 regularization toward the defaults."""
    batches = (
        tokenize_for_tagging(texts[rows])
        for rows in iter_text_slices(texts, _BYTES_PER_BATCH)
    )
    features = np.vstack(
        [_document_features(tagger.marginals(words), words.bounds) for words in batches]
    )

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ (delta + _DEFAULT_WEIGHTS)
        loss = np.logaddexp(0, log_odds).sum() - log_odds @ is_toxic + delta @ delta / 2
        return loss, (_sigmoid(log_odds) - is_toxic) @ features + delta

    return ToxicityModel(
        tagger,
        tuple(
            minimize_lbfgs(loss_and_gradient, len(_DEFAULT_WEIGHTS)) + _DEFAULT_WEIGHTS
        ),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 2500,
    max_bytes: int = 8 << 20,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Train a model from `labels`, which mark each `doc_id` as `toxic` (1) or clean (0).

    The training sample is capped at `documents_per_label` documents per class and `max_bytes` of
    text, and the CRF is fitted on at most `max_words` words. Null labels, ids and texts are ignored.
    Unless both classes are present, the model flags nothing as toxic. If word-level annotations
    are available, build the model from `fit_tagger` instead.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    clean_ids = sample_by_doc_id(typed_labels.where("toxic = 0"), documents_per_label)
    toxic_ids = sample_by_doc_id(typed_labels.where("toxic = 1"), documents_per_label)
    sample = fetch_sample(docs, clean_ids.union(toxic_ids), max_bytes)
    texts = sample["text"]
    is_toxic = sample["toxic"].to_numpy() == 1
    tagger = fit_tagger(*tag_passages(texts, is_toxic, max_words))
    return (
        _calibrate(tagger, texts, is_toxic)
        if len(tagger.features)
        else ToxicityModel(tagger)
    )


def score_texts(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    """Compute the score and toxic spans of each text in an Arrow array. See `predict_toxicity`."""
    words = tokenize_for_tagging(texts)
    marginals = model.tagger.marginals(words)
    scores = _sigmoid(
        (_document_features(marginals, words.bounds) * model.score_weights).sum(axis=1)
    )
    scores[np.diff(words.bounds) == 0] = 0

    text_indices, run_starts, run_ends = arrays.find_consecutive_runs(
        np.flatnonzero(marginals >= 0.5), words.bounds
    )
    span_ends = words.starts[run_ends - 1] + words.sizes[run_ends - 1]
    offsets = np.stack(
        [words.text_starts[text_indices], words.starts[run_starts], span_ends]
    )
    continuation_bytes = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    offsets -= np.searchsorted(continuation_bytes, offsets)
    spans = pa.StructArray.from_arrays(
        list(offsets[1:] - offsets[0]), fields=list(_SPAN_TYPE)
    )
    spans_per_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [scores, spans_per_text], fields=list(_PREDICTION_TYPE)
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with the text's `score` and its toxic `spans` as code point offsets.

    The score is the probability that the text is toxic, derived from the marginal probabilities of
    its words. A span is a run of words whose marginals are at least 0.5. Case and punctuation are
    ignored in every script, and invalid UTF-8 bytes act as word separators. Nulls and texts without
    words score 0.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_udf(texts: pa.Array) -> pa.Array:
        predictions = [
            score_texts(model, texts[rows])
            for rows in iter_text_slices(texts, _BYTES_PER_BATCH)
        ]
        return pa.chunked_array(predictions, _PREDICTION_TYPE).combine_chunks()

    return predict_udf(F.make_valid_utf8(text.cast("string")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, preserving all columns.

    The filter depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    return docs.where(predict_toxicity(F.col("text"), model)["score"] < threshold)
