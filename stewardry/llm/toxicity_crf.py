"""A linear-chain conditional random field (CRF) that tags each word as toxic or clean.

A word's emission score for the toxic tag sums the weights of the word, its prefixes and suffixes,
and its two neighbors. Sequences start and end in the clean state, so transitions into and out of
the toxic state always pair up, and the four transition weights reduce to one: toxic to toxic
(Lafferty, McCallum and Pereira, "Conditional random fields", 2001).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stewardry.llm import arrays
from stewardry.llm.words import NON_ALPHANUMERIC, WordSpans, hash_spans, split_words

# Affix lengths: positive for prefixes, negative for suffixes.
_AFFIX_BYTES = (3, 4, 5, 6, 7, 8, 9, 10, -3, -5)
# Log odds that an unseen word is toxic, before any training.
_PRIOR_LOG_ODDS = -8.0
_CHUNK_LENGTH = 64
# Non-ASCII characters other than letters, digits and combining marks: quotes, dashes, spaces, emoji.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"


def tokenize_for_tagging(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase runs of letters and digits in any script.

    Normalization maps code points one to one, so code point offsets match the original texts.
    """
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    return split_words(pc.utf8_lower(normalized), NON_ALPHANUMERIC)


def word_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id and the vocabulary's feature hashes, one row per template.

    The first template is the whole word, which is also the fallback for a word too short for an affix.
    """
    vocab = arrays.group_hashes(words.hashes())
    starts = words.starts[vocab.firsts()]
    sizes = words.sizes[vocab.firsts()]
    features = np.tile(vocab.keys, (1 + len(_AFFIX_BYTES), 1))
    for affix_hashes, affix in zip(features[1:], _AFFIX_BYTES):
        long_words = np.flatnonzero(sizes > abs(affix))
        affix_starts = starts[long_words] + affix % sizes[long_words] * (affix < 0)
        affix_hashes[long_words] = ~hash_spans(
            words.data, affix_starts, np.full(len(long_words), abs(affix))
        )
    return (
        vocab.numbers(),
        features + np.arange(len(features), dtype=np.uint64)[:, None],
    )


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute each word's forward message: the factor by which preceding words scale its odds.

    The chain is split into chunks that are processed in one vectorized sweep. Each chunk is then
    seeded with the previous chunk's last message, until convergence. Two sweeps nearly always suffice.
    """
    chunks = (
        np.pad(odds, (0, -len(odds) % _CHUNK_LENGTH))
        .reshape(-1, _CHUNK_LENGTH)
        .T.copy()
    )
    messages = np.ones((_CHUNK_LENGTH + 1, chunks.shape[1]))
    while True:
        for step in range(_CHUNK_LENGTH):
            forward = chunks[step] * messages[step]
            messages[step + 1] = (1 + transition_factor * forward) / (1 + forward)
        if np.allclose(messages[0, 1:], messages[-1, :-1], rtol=1e-14, atol=0):
            return messages[:-1].T.ravel()[: len(odds)]
        messages[0, 1:] = messages[-1, :-1]


class LinearChain:
    """Concatenated word sequences, masked so that no information crosses a text boundary."""

    def __init__(self, offsets: np.ndarray) -> None:
        interior_mask = np.ones(offsets[-1] + 1)
        interior_mask[offsets] = 0
        self.has_before = interior_mask[:-1]
        self.has_after = interior_mask[1:]

    def before(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * self.has_before

    def after(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1) * self.has_after

    def forward_backward(
        self, scores: np.ndarray, transition: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's forward odds (given the words up to it) and marginal probability."""
        odds = np.exp(np.minimum(scores, 100))
        transition_factor = np.exp(np.clip(transition, -100, 100))
        forward = odds * _forward_messages(odds * self.has_after, transition_factor)
        posterior_odds = (
            forward
            * _forward_messages((odds * self.has_before)[::-1], transition_factor)[::-1]
        )
        return forward, posterior_odds / (1 + posterior_odds)


@dataclass(frozen=True)
class CrfTagger:
    """A trained CRF tagger.

    `weights` has one column for each of the sorted `features`, plus a zero column for unknown ones.
    Its rows hold the feature's contribution to the current, next and previous word.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's column index in `weights`, or -1 if the feature is unknown."""
        indices = pc.index_in(features.ravel(), pa.array(self.features))
        return indices.fill_null(-1).to_numpy().reshape(features.shape)

    def scores(
        self, chain: LinearChain, word_ids: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        word_scores = self.weights[0][columns].sum(axis=0)
        weights_for_next, weights_for_prev = self.weights[1:, columns[0]]
        context_scores = chain.before(weights_for_next[word_ids]) + chain.after(
            weights_for_prev[word_ids]
        )
        return _PRIOR_LOG_ODDS + self.bias + word_scores[word_ids] + context_scores

    def marginals(self, words: WordSpans) -> np.ndarray:
        """Return the probability that each word is toxic, given its whole text."""
        chain, (word_ids, features) = LinearChain(words.bounds), word_features(words)
        scores = self.scores(chain, word_ids, self.columns(features))
        return chain.forward_backward(scores, self.transition)[1]


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimize `objective` with L-BFGS from zero, until a step improves the loss by at most 0.1%."""
    params, history = np.zeros(n_params), []
    loss, gradient = objective(params)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if loss - trial[0] <= 1e-3 * abs(loss):
            return params + direction
        history = [*history[-7:], (direction, trial[1] - gradient)]
        params, (loss, gradient) = params + direction, trial
    return params


def fit_tagger(
    texts: Sequence[str], tags: Sequence[bool], l2_penalty: float = 0.05
) -> CrfTagger:
    """Fit a CRF by L2-regularized maximum likelihood.

    `tags` must have one entry per word from `tokenize_for_tagging`. Weights are learned only for the
    features of toxic words and for their neighboring words.
    """
    words = tokenize_for_tagging(pa.array(texts, pa.large_string()))
    labels = np.asarray(tags, float)
    if len(labels) != len(words.starts):
        raise ValueError(f"{len(labels)} tags for {len(words.starts)} words")
    chain, (word_ids, features) = LinearChain(words.bounds), word_features(words)
    neighbor_ids = word_ids[chain.before(labels) + chain.after(labels) > 0]
    feature_vocab = np.union1d(
        features[:, word_ids[labels > 0]], features[0, neighbor_ids]
    )
    toxic_pair_count = labels @ chain.before(labels)

    def build_tagger(params: np.ndarray) -> CrfTagger:
        return CrfTagger(
            feature_vocab,
            np.pad(params[2:].reshape(3, len(feature_vocab)), ((0, 0), (0, 1))),
            *params[:2],
        )

    columns = build_tagger(np.zeros(2 + 3 * len(feature_vocab))).columns(features)

    def sum_by_feature(residuals: np.ndarray, n_templates: int) -> np.ndarray:
        word_sums = np.tile(np.bincount(word_ids, residuals), n_templates)
        return np.bincount(
            columns[:n_templates].ravel() + 1, word_sums, len(feature_vocab) + 1
        )[1:]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        tagger = build_tagger(params)
        scores = np.minimum(tagger.scores(chain, word_ids, columns), 100)
        forward, marginals = chain.forward_backward(scores, tagger.transition)
        prev_toxic_odds = chain.before(forward) * np.exp(tagger.transition)
        residuals = marginals - labels
        gradient = np.concatenate(
            [
                [
                    residuals.sum(),
                    marginals @ (prev_toxic_odds / (1 + prev_toxic_odds))
                    - toxic_pair_count,
                ],
                sum_by_feature(residuals, len(columns)),
                sum_by_feature(chain.after(residuals), 1),
                sum_by_feature(chain.before(residuals), 1),
            ]
        )
        loss = (
            np.log1p(forward).sum()
            - scores @ labels
            - tagger.transition * toxic_pair_count
        )
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    return build_tagger(minimize_lbfgs(loss_and_gradient, 2 + 3 * len(feature_vocab)))
