"""Shingling, MinHash signatures and task-local comparisons for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from stewardry.llm import arrays
from stewardry.llm.words import split_words, hash_windows, find_window_starts


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of lowercased shingles of `shingle_words` words have
    a Jaccard similarity of at least `threshold`. With signatures of length `coordinates`, the
    false-negative rate is at most `miss_rate` for a pair exactly at the threshold, and much lower
    for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not self.min_collisions():
            raise ValueError("this threshold and miss rate need more coordinates")

    def min_collisions(self) -> int:
        """Return the number of matching signature values required for an exact set comparison."""
        num_perm = self.coordinates
        match_prob = self.threshold
        binomial_pmf = (
            math.comb(num_perm, k) * match_prob**k * (1 - match_prob) ** (num_perm - k)
            for k in range(num_perm)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets.

    A non-empty text shorter than `shingle_size` is padded to a single shingle.
    """
    words = split_words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    starts, offsets = find_window_starts(
        arrays.sizes_to_offsets(word_counts + padding), shingle_size
    )
    shingles = hash_windows(padded_hashes, shingle_size)[starts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_offsets = arrays.run_offsets(shingles, arrays.sequence_indices(offsets))
    return shingles[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def signatures(shingles: np.ndarray, offsets: np.ndarray, num_perm: int) -> np.ndarray:
    """Compute each set's MinHash signature, hashing each minimum with its permutation index."""
    perm_indices = np.arange(num_perm, dtype=np.uint64)
    odd_hashes = shingles | 1
    permuted = np.empty_like(shingles)
    min_hashes = [
        arrays.reduce_sequences(
            np.minimum, np.multiply(odd_hashes, factor, out=permuted), offsets
        )
        for factor in arrays.mix_hash(perm_indices) | 1
    ]
    return arrays.pair_hash(np.stack(min_hashes, axis=1), perm_indices)


def find_collision_groups(
    list_ids: np.ndarray, sketches: np.ndarray, min_collisions: int
) -> np.ndarray:
    """Return, for each posting, the index of the first posting in its connected component.

    Postings in the same posting list are connected if their sketches match in at least
    `min_collisions` positions. The search is vectorised across all lists. A labelled posting is
    never a match candidate again, so a list of near-duplicates takes a single iteration.
    """
    n_postings = len(list_ids)
    roots = np.full(n_postings, -1)
    pending = np.arange(n_postings)
    while len(pending):
        offsets = arrays.run_offsets(list_ids[pending])
        unvisited = roots[pending] < 0
        current = (
            np.minimum.reduceat(pending + n_postings * unvisited, offsets[:-1])
            % n_postings
        )
        roots[current] = np.where(roots[current] < 0, current, roots[current])
        probes = np.repeat(current, np.diff(offsets))
        is_candidate = unvisited & (pending != probes)
        left = pending[is_candidate]
        right = probes[is_candidate]
        is_match = (
            np.count_nonzero(sketches[left] == sketches[right], axis=1)
            >= min_collisions
        )
        roots[left[is_match]] = roots[right[is_match]]
        has_unvisited = np.logical_or.reduceat(roots[pending] < 0, offsets[:-1])
        pending = pending[
            np.repeat(has_unvisited, np.diff(offsets)) & (pending != probes)
        ]
    return roots


class SetComparer:
    """Compares a bounded batch of texts using their full shingle sets and MinHash signatures."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        shingles, self.bounds = shingle_sets(texts, similarity.shingle_words)
        self.sizes = np.diff(self.bounds)
        self.signatures = signatures(shingles, self.bounds, similarity.coordinates)
        self.min_collisions = similarity.min_collisions()
        self.threshold = Fraction(similarity.threshold).limit_denominator()
        self.members = arrays.group_hashes(shingles).numbers()
        self.marks = np.zeros(len(shingles), bool)

    def near_copies(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that are near-duplicates of the text at `index`.

        Candidates are filtered by signature collisions, then verified by exact Jaccard similarity.
        """
        collisions = (self.signatures[candidates] == self.signatures[index]).sum(axis=1)
        candidates = candidates[
            (collisions >= self.min_collisions) & (self.sizes[candidates] > 0)
        ]
        if not len(candidates):
            return candidates
        query_shingles = self.members[self.bounds[index] : self.bounds[index + 1]]
        sizes = self.sizes[candidates]
        self.marks[query_shingles] = True
        is_shared = self.marks[
            self.members[arrays.concat_ranges(self.bounds[candidates], sizes)]
        ]
        self.marks[query_shingles] = False
        intersection = np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(query_shingles) + sizes - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]

    def merge(self, labels: np.ndarray, start: int, end: int) -> None:
        """Merge near-duplicate clusters in `labels[start:end]` in place.

        Each merged cluster takes its smallest label. Pairs that already share a label are skipped.
        """
        range_labels = labels[start:end]
        for index in range(start, end - 1):
            candidates = (
                index + 1 + np.flatnonzero(labels[index + 1 : end] != labels[index])
            )
            if not len(candidates):
                break
            if len(duplicates := self.near_copies(index, candidates)):
                labels_to_merge = labels[np.append(duplicates, index)]
                range_labels[(range_labels[:, None] == labels_to_merge).any(axis=1)] = (
                    labels_to_merge.min()
                )
