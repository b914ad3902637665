"""Text scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates each order's maximum-likelihood estimate (MLE) with the
lower-order mixture, down to a uniform distribution over the vocabulary plus one unknown word. The
interpolation weight depends on the context count, bucketed by powers of two. Weights are fitted by
expectation-maximisation on leave-one-out estimates, excluding one training document at a time
(Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data", 1980).

Every n-gram of every training document is counted, keyed by a 64-bit hash. The counts stay
distributed; only bounded-size histograms are collected to the driver to fit the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm import arrays, blocks
from stewardry.llm.blocks import (
    block_slices,
    pack_words,
    unpack_word_offsets,
    unpack_word_hashes,
)
from stewardry.llm.tables import intermediate_tables
from stewardry.llm.words import split_words
from stewardry.sources.scratch import materialize, materialize_with_metrics

# Document roles. `_DELETED` documents are included in the counts and also used to fit the weights.
_SCORED_ONLY, _COUNTED, _DELETED = range(3)
_START, _END = arrays.mix_hash(np.array([1, 2], np.uint64))
_BUCKETS = 64
_BINS_PER_DOUBLING = 16

_BLOCK_SCHEMA = pa.schema(
    {"use": pa.int32(), "doc_ids": blocks.INT64_LIST, **blocks.WORD_FIELDS}
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """Training corpus statistics and interpolation weights per order and context bucket."""

    order: int
    n_documents: int
    n_tokens: int
    n_types: int
    weights: tuple[np.ndarray, ...] = ()


def _make_blocks(batch: pa.RecordBatch) -> Iterator[blocks.Block]:
    roles = batch["use"].to_numpy()
    for role in np.unique(roles).tolist():
        role_batch = batch.filter(roles == role)
        for rows in block_slices(role_batch["text"]):
            words = split_words(role_batch["text"][rows], lower=True)
            packed = pack_words(words.hashes(), words.bounds)
            yield {
                "use": role,
                "doc_ids": role_batch["doc_id"][rows].to_pylist(),
                **packed,
            }


def _token_offsets(block: blocks.Block) -> np.ndarray:
    word_offsets = unpack_word_offsets(block)
    return word_offsets + np.arange(len(word_offsets))


def _extract_ngrams(order: int, block: blocks.Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and count increment of the n-gram ending at each token, for each order.

    Only unigram hashes are odd, so that shards can count the vocabulary.
    """
    tokens = np.insert(unpack_word_hashes(block), unpack_word_offsets(block)[1:], _END)
    hashes = np.tile(tokens, (order, 1))
    for context_len in range(1, order):
        contexts = np.roll(hashes[context_len - 1], 1)
        contexts[_token_offsets(block)[:-1]] = _START ^ np.uint64(context_len)
        hashes[context_len] = arrays.pair_hash(contexts, tokens) >> 1 << 1
    hashes[0] |= 1
    return hashes.ravel(), np.broadcast_to(
        int(block["use"] != _SCORED_ONLY), hashes.size
    )


def _count_types(hashes: np.ndarray, counts: np.ndarray) -> int:
    return np.count_nonzero(counts[hashes & 1 == 1])


def _mle_estimates(
    counts: np.ndarray,
    offsets: np.ndarray,
    n_tokens: np.ndarray | int,
    n_documents: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's context bucket and maximum-likelihood estimate, one order at a time.

    The context count equals the count of the (n-1)-gram ending at the previous token, because
    every word is followed by another token. Bucket 0 holds unseen contexts.
    """
    context_counts = np.broadcast_to(n_tokens, counts.shape[1])
    for ngram_counts in counts:
        yield np.frexp(context_counts)[1], ngram_counts / np.maximum(context_counts, 1)
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = n_documents


def _leave_one_out_estimates(
    model: NgramModel, block: blocks.Block, counts: np.ndarray
) -> dict:
    """Compute each token's buckets and estimates with its own document excluded from the counts."""
    offsets = _token_offsets(block)
    doc_indices = arrays.sequence_indices(offsets)
    hashes, _ = _extract_ngrams(model.order, block)
    doc_ngrams = arrays.group_hashes(
        arrays.pair_hash(hashes, np.tile(doc_indices, model.order))
    )
    loo_counts = (counts - doc_ngrams.spread(doc_ngrams.sizes())).reshape(
        model.order, -1
    )
    n_tokens = model.n_tokens - np.diff(offsets)[doc_indices]
    columns = {}
    for context_len, pair in enumerate(
        _mle_estimates(loo_counts, offsets, n_tokens, model.n_documents - 1)
    ):
        columns[f"bucket_{context_len}"], columns[f"estimate_{context_len}"] = pair
    return columns


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit one interpolation weight per bucket by expectation-maximisation.

    The input is a histogram of held-out tokens by bucket and by the ratio of the MLE to the
    lower-order probability. Add-one smoothing keeps fitted weights strictly between 0 and 1. An
    empty bucket inherits the weight of the nearest non-empty bucket below it, or 0.5 if there is
    none. Bucket 0 (unseen contexts) always has weight 0.
    """
    totals = np.bincount(buckets, counts, _BUCKETS)
    weights = np.full(_BUCKETS, 0.5)
    prev_weights = np.zeros(_BUCKETS)
    while np.abs(weights - prev_weights).max() > 1e-7:
        weighted_ratios = weights[buckets] * ratios
        expected = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _BUCKETS,
        )
        prev_weights = weights
        weights = (expected + 1) / (totals + 2)
    weights = weights[
        np.maximum.accumulate(np.where(totals > 0, np.arange(_BUCKETS), 0))
    ]
    weights[0] = 0
    return weights


def _fit_interpolation_weights(
    model: NgramModel, ngram_counts: blocks.AggregatedBlocks
) -> NgramModel:
    """Fit each order's weights against the lower-order mixture, starting with unigrams."""
    fields = [("bucket", pa.int32()), ("estimate", pa.float32())]
    schema = pa.schema(
        {f"{name}_{n}": dtype for n in range(model.order) for name, dtype in fields}
    )
    tuning_blocks = replace(
        ngram_counts, blocks=ngram_counts.blocks.filter(F.col("use") == _DELETED)
    )
    token_estimates = materialize(
        tuning_blocks.map(partial(_leave_one_out_estimates, model), schema)
    )

    weights = []
    lower_order_prob = F.lit(1 / (model.n_types + 1))
    for context_len in range(model.order):
        bucket = F.col(f"bucket_{context_len}")
        estimate = F.col(f"estimate_{context_len}")
        ratio = estimate / lower_order_prob
        histogram = (
            token_estimates.filter(bucket > 0)
            .groupBy(
                bucket.alias("bucket"),
                F.rint(F.log2(ratio) * _BINS_PER_DOUBLING).alias("bin"),
            )
            .count()
            .toArrow()
            .sort_by([("bucket", "ascending"), ("bin", "ascending")])
        )
        ratios = np.exp2(
            histogram["bin"].fill_null(-np.inf).to_numpy() / _BINS_PER_DOUBLING
        )
        bucket_weights = fit_weights(
            histogram["bucket"].to_numpy(), ratios, histogram["count"].to_numpy()
        )
        weights.append(bucket_weights)
        weight = F.lit(bucket_weights)[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return replace(model, weights=tuple(weights))


def _scores(model: NgramModel, block: blocks.Block, counts: np.ndarray) -> dict:
    offsets = _token_offsets(block)
    counts = counts.reshape(model.order, -1)
    probabilities = 1 / (model.n_types + 1)
    estimates = _mle_estimates(counts, offsets, model.n_tokens, model.n_documents)
    for weights, (buckets, estimate) in zip(model.weights, estimates):
        probabilities = probabilities + weights[buckets] * (estimate - probabilities)
    unigram_probs = (counts[0] + 0.5) / (model.n_tokens + 0.5 * (model.n_types + 1))
    return {
        "doc_id": block["doc_ids"],
        "held_out": np.full(len(offsets) - 1, block["use"] == _SCORED_ONLY),
        "n_tokens": np.diff(offsets),
        "n_known": arrays.reduce_sequences(np.add, np.minimum(counts[0], 1), offsets),
        "base_score": arrays.reduce_sequences(np.add, np.log10(unigram_probs), offsets),
        "score": arrays.reduce_sequences(np.add, np.log10(probabilities), offsets),
    }


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, delete_one_in: int = 10
) -> tuple[DataFrame, NgramModel]:
    """Train on the rows where `is_training` is true, then score the full text of every row.

    Text is lowercased, split on whitespace and terminated with an end token. One in
    `delete_one_in` training documents, sampled by a hash of the id, is used to fit the weights.

    Returns the scores and the fitted model. Each score row has `doc_id`, `held_out` (excluded from
    training), `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability) and
    `base_score` (log10 probability under a unigram model with add-0.5 smoothing).

    Null text is treated as empty and has only the end token. Rows where `is_training` is null are
    held out. Duplicate rows and rows with null ids are each counted and scored. With no training
    rows, every token maps to the unknown word and scores are 0. Other columns are ignored.
    """
    doc_id = F.col("doc_id").cast("long")
    in_tuning_sample = F.pmod(F.xxhash64(doc_id), delete_one_in) == 0
    role = (
        F.when(is_training & in_tuning_sample, _DELETED)
        .when(is_training, _COUNTED)
        .otherwise(_SCORED_ONLY)
    )
    rows = docs.select(
        doc_id.alias("doc_id"), F.col("text").cast("string"), role.alias("use")
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    token_count = F.col("n_words") + F.size("doc_ids")
    is_counted = F.col("use") != _SCORED_ONLY
    with intermediate_tables(docs.sparkSession):
        packed_blocks, n_documents, n_tokens, total_tokens = materialize_with_metrics(
            blocks.build_blocks(rows, _make_blocks, _BLOCK_SCHEMA),
            sum_if(F.size("doc_ids"), is_counted),
            sum_if(token_count, is_counted),
            sum_if(token_count, F.lit(True)),
        )
        ngram_counts = blocks.combine_by_key(
            packed_blocks,
            partial(_extract_ngrams, order),
            np.add,
            order * total_tokens,
            order,
            _count_types,
        )
        model = _fit_interpolation_weights(
            NgramModel(order, n_documents, n_tokens, ngram_counts.tally), ngram_counts
        )
        return (
            materialize(ngram_counts.map(partial(_scores, model), _SCORE_SCHEMA)),
            model,
        )
