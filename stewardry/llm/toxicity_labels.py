"""Derive word-level tags from document-level labels (weak supervision).

A cue is a word, prefix or suffix that occurs, or repeats, almost exclusively in toxic documents and
remains significant after correcting for multiple comparisons. Words that match a cue in a toxic
document are tagged toxic; all other words are tagged clean.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from stewardry.llm import arrays, minhash
from stewardry.llm.toxicity_crf import tokenize_for_tagging, word_features
from stewardry.llm.words import iter_text_slices

_MIN_PRECISION = 0.85
# Term frequency thresholds: a word that is harmless once may be a cue when a document repeats it.
_REPEATS = (1, 3)
# Maximum expected number of false positive cues at any given document frequency.
_MAX_EXPECTED_FALSE_CUES = 0.25
_PASSAGE_WORDS = 8


def _deduplicate_similar_texts(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the indices of texts that have no earlier near-duplicate with the same label.

    Without deduplication, any word in a repeated document could become a cue.
    """
    signature_batches = (
        minhash.signatures(*minhash.shingle_sets(texts[rows], 2), 16)
        + is_toxic[rows, None]
        for rows in iter_text_slices(texts, 1 << 20)
    )
    index_by_hash: dict[int, int] = {}
    unique_indices = []
    for index, signature in enumerate(
        row for batch in signature_batches for row in batch.tolist()
    ):
        match_counts = Counter(
            index_by_hash[value] for value in signature if value in index_by_hash
        )
        if max(match_counts.values(), default=0) < 6:
            unique_indices.append(index)
            index_by_hash.update(dict.fromkeys(signature, index))
    return np.array(unique_indices, np.int64)


def _select_cue_features(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return a mask of the features that are cues, given their document frequency in each class."""
    log_factorials = np.append(
        0, np.cumsum(np.log(np.arange(1, n_toxic + n_clean + 1)))
    )

    def log_choose(n: int, k: np.ndarray) -> np.ndarray:
        return log_factorials[n] - log_factorials[k] - log_factorials[n - k]

    total_freq = toxic_freq + clean_freq
    candidate_counts = np.cumsum(np.bincount(total_freq)[::-1])[::-1]
    is_cue = toxic_freq >= np.maximum(_MIN_PRECISION * total_freq, 2)
    log_combinations = log_choose(n_toxic, toxic_freq[is_cue]) + log_choose(
        n_clean, clean_freq[is_cue]
    )
    hypergeom_probs = np.exp(
        log_combinations - log_choose(n_toxic + n_clean, total_freq[is_cue])
    )
    is_cue[is_cue] = (
        hypergeom_probs * candidate_counts[total_freq[is_cue]]
        <= _MAX_EXPECTED_FALSE_CUES
    )
    return is_cue


def _index_recurring_features(
    hashes: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the feature ids and the number of ids. Features that occur only once share id 0."""
    feature_ids = np.zeros(hashes.shape, np.int32)
    next_id = 1
    for id_row, hash_row in zip(feature_ids, hashes):
        groups = arrays.group_hashes(hash_row)
        is_recurring = groups.reduce(np.add, word_counts) > 1
        id_row[:] = groups.spread(
            np.where(is_recurring, next_id - 1 + np.cumsum(is_recurring), 0)
        )
        next_id += np.count_nonzero(is_recurring)
    return feature_ids, next_id


def _has_cue(
    word_ids: np.ndarray,
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Flag words that match a cue, given `word_features` output, document indices and labels.

    Each iteration removes the toxic documents already covered by a cue and searches again, so that
    rarer cues become significant among the remaining documents.
    """
    feature_ids, n_features = _index_recurring_features(hashes, np.bincount(word_ids))
    clean_freqs = np.zeros((len(_REPEATS), n_features), np.int64)
    toxic_postings = []
    for id_row in feature_ids:
        pairs = np.sort(id_row.astype(np.int64)[word_ids] << 32 | doc_indices)
        offsets = arrays.run_offsets(pairs)
        (features, docs), term_freq = np.divmod(pairs[offsets[:-1]], 1 << 32), np.diff(
            offsets
        )
        for clean_freq, min_repeats in zip(clean_freqs, _REPEATS):
            clean_freq += np.bincount(
                features[~is_toxic[docs] & (term_freq >= min_repeats)],
                minlength=n_features,
            )
        toxic_postings.append(
            np.stack([features, docs, term_freq], dtype=np.int32)[
                :, is_toxic[docs] & (features > 0)
            ]
        )

    is_cue = np.zeros(n_features, bool)
    remaining = np.hstack(toxic_postings)
    while True:
        features, docs, term_freq = remaining
        class_sizes = (np.count_nonzero(np.bincount(docs)), np.count_nonzero(~is_toxic))
        for clean_freq, min_repeats in zip(clean_freqs, _REPEATS):
            is_cue |= _select_cue_features(
                np.bincount(features[term_freq >= min_repeats], minlength=n_features),
                clean_freq,
                *class_sizes,
            )
        is_covered = np.isin(docs, docs[is_cue[features]])
        if not is_covered.any():
            return is_cue[feature_ids].any(axis=0)[word_ids]
        remaining = remaining[:, ~is_covered]


def tag_passages(
    texts: pa.Array, is_toxic: np.ndarray, max_words: int
) -> tuple[list[str], np.ndarray]:
    """Sample short passages, up to `max_words` words in total, and return them with word-level tags.

    Passages with a cue take up to a third of the budget; the rest come from clean documents.
    """
    unique_indices = _deduplicate_similar_texts(texts, is_toxic)
    words = tokenize_for_tagging(texts.take(unique_indices))
    is_toxic = is_toxic[unique_indices]
    doc_indices = arrays.sequence_indices(words.bounds)
    has_cue = _has_cue(*word_features(words), doc_indices, is_toxic)

    passage_offsets = arrays.run_offsets(
        doc_indices, np.arange(len(doc_indices)) // _PASSAGE_WORDS
    )
    passage_has_cue = arrays.reduce_sequences(np.logical_or, has_cue, passage_offsets)
    is_clean = ~passage_has_cue & ~is_toxic[doc_indices[passage_offsets[:-1]]]
    max_passages = max_words // _PASSAGE_WORDS
    permute = np.random.default_rng(0).permutation
    sampled = permute(np.flatnonzero(passage_has_cue))[: max_passages // 3]
    sampled = np.append(sampled, permute(np.flatnonzero(is_clean)))[:max_passages]

    first_words = passage_offsets[sampled]
    last_words = passage_offsets[sampled + 1] - 1
    spans = zip(
        words.starts[first_words], words.starts[last_words] + words.sizes[last_words]
    )
    tags = (has_cue & is_toxic[doc_indices])[
        arrays.concat_ranges(first_words, last_words + 1 - first_words)
    ]
    return [
        words.data[start:end].decode(errors="replace") for start, end in spans
    ], tags
