"""Word tokenization for Spark columns, and tokenization and hashing for arrays inside tasks.

Only A to Z are lowercased, so results do not depend on the locale or Unicode version.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.llm.arrays import (
    sizes_to_offsets,
    balanced_chunks,
    mix_hash,
    pair_hash,
    concat_ranges,
)

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def extract_alphanumeric_words(text: Column) -> Column:
    """Extract lowercased runs of ASCII letters, digits and any non-ASCII characters."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


class WordSpans(NamedTuple):
    """Word offsets and sizes within the concatenated UTF-8 bytes of a batch of texts."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> WordSpans:
    """Split each text into word spans. Nulls are treated as empty texts."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # Pad with trailing spaces so `hash_spans` can safely read eight bytes from any word.
    data = b" ".join([b"", *encoded, b" " * 8])
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]
    text_starts = 1 + sizes_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    bounds = np.searchsorted(starts, text_starts)
    return WordSpans(
        data.lower() if lower else data, text_starts, starts, sizes, bounds
    )


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix_hash(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        pair_hash(mix_hash(tail_blocks), offsets), sizes_to_offsets(tail_counts)[:-1]
    )
    return pair_hash(hashes, sizes)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` elements."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = pair_hash(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def find_window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of windows that fit in one sequence, and per-sequence offsets into them."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), sizes_to_offsets(window_counts)


def get_text_byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the size of each text in bytes, including one separator byte."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def iter_text_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about `batch_bytes` each, to bound a task's memory usage."""
    return (
        slice(start, end)
        for start, end in balanced_chunks(get_text_byte_sizes(texts), batch_bytes)
    )
