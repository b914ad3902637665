"""Recompression of word sequences, giving identical windows the same anchor at any position.

Each round replaces every run of a repeated symbol with a single symbol, partitions the symbols into
left and right sets, and replaces each adjacent left-right pair with a single symbol (Jeż,
"Recompression: a simple and powerful technique for word equations", 2016). A new symbol's id is a
hash of its parts, and one bit of that id determines its side. All tasks therefore use the same ids
in every round without a shared dictionary.

Identical substrings produce the same symbols except near their boundaries. To track how far that
effect extends, each symbol carries its context: the range of words that determined its formation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stewardry.llm.arrays import pair_hash, run_offsets

_OUT_OF_BOUNDS = np.iinfo(np.int32).max


class Level(NamedTuple):
    """Symbols in text order, each with its starting word offset and context range."""

    names: np.ndarray
    starts: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def _next_level(
    level: Level,
    symbols: np.ndarray,
    starts: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> Level:
    """Build the next level from the new symbols.

    Each depends on the old symbols `context_first` to `context_last`, which may be out of bounds.
    """
    context_starts = level.context_starts.take(context_first, mode="clip")
    context_ends = level.context_ends.take(context_last, mode="clip")
    if context_first[0] < 0:
        context_starts[0] = -1
    if context_last[-1] == len(level.names):
        context_ends[-1] = _OUT_OF_BOUNDS
    return Level(symbols, level.starts[starts], context_starts, context_ends)


def _compress_runs(level: Level) -> Level:
    offsets = run_offsets(level.names)
    starts, lengths = offsets[:-1], np.diff(offsets)
    symbols = level.names[starts]
    repeat_indices = np.flatnonzero(lengths > 1)
    symbols[repeat_indices] = pair_hash(
        symbols[repeat_indices], lengths[repeat_indices]
    )
    return _next_level(level, symbols, starts, starts - 1, offsets[1:])


def _compress_pairs(level: Level, bit: int) -> Level:
    is_left = level.names & 1 << bit != 0
    is_pair_end = np.zeros(len(is_left), bool)
    is_pair_end[1:] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end)
    pair_ends = np.flatnonzero(is_pair_end)
    symbols = level.names[starts]
    depends_on_next = is_left[starts]
    pair_indices = pair_ends - 1 - np.arange(len(pair_ends))
    symbols[pair_indices] = pair_hash(symbols[pair_indices], level.names[pair_ends])
    return _next_level(
        level, symbols, starts, starts - ~depends_on_next, starts + depends_on_next
    )


def recompress(word_hashes: np.ndarray, rounds: int) -> list[Level]:
    """Return the initial level and the level after each round. `word_hashes` must be non-empty."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Level(word_hashes, positions, positions, positions + 1)]
    for bit in range(rounds):
        levels.append(_compress_pairs(_compress_runs(levels[-1]), bit))
    return levels


def _find_longest_symbols(
    level: Level, n_words: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the longest symbol per range, breaking ties by id, then last position."""
    lengths = np.minimum(np.diff(level.starts, append=n_words), 255).astype(np.uint64)
    sort_keys = np.arange(len(lengths) + 1, dtype=np.uint64)
    sort_keys[:-1] |= lengths << 56 | level.names >> 40 << 32
    offsets = run_offsets(starts, ends)
    range_bounds = np.stack([starts[offsets[:-1]], ends[offsets[:-1]]], axis=1).ravel()
    longest = np.maximum.reduceat(sort_keys, range_bounds)[::2] & 0xFFFFFFFF
    return np.repeat(longest.view(np.int64), np.diff(offsets))


def window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, rounds: int
) -> np.ndarray:
    """Return an anchor hash for each window that depends only on the window's words.

    Adjacent windows often share an anchor. It identifies a symbol and its context: the longest
    symbol whose context lies inside the window, at the highest level that has one. Single words
    always qualify.
    """
    anchors = np.empty(len(starts), np.uint64)
    pending = np.arange(len(starts))
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes, out=prefix_sums[1:])
    levels = recompress(word_hashes, rounds) if len(starts) else []
    while len(pending):
        level = levels.pop()
        window_starts = starts[pending].astype(np.int32)
        range_starts = np.searchsorted(level.context_starts, window_starts)
        range_ends = np.searchsorted(level.context_ends, window_starts + width, "right")
        has_symbol = range_starts < range_ends
        longest = _find_longest_symbols(
            level, len(word_hashes), range_starts[has_symbol], range_ends[has_symbol]
        )
        context_hashes = (
            prefix_sums[level.context_ends[longest]]
            - prefix_sums[level.context_starts[longest]]
        )
        anchors[pending[has_symbol]] = pair_hash(level.names[longest], context_hashes)
        pending = pending[~has_symbol]
    return anchors
