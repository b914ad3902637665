"""Array helpers for code that runs on executors.

Variable-length sequences are stored as one flat array plus `offsets`: sequence i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _STEP
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered (hash, integer) pair."""
    return mix_hash(left * _STEP + right.astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive sequences to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_consecutive_runs(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group sorted positions into consecutive runs per sequence: (sequence index, start, end)."""
    sequence_ids = np.searchsorted(offsets, positions, "right") - 1
    runs = run_offsets(sequence_ids, positions - np.arange(len(positions)))
    return sequence_ids[runs[:-1]], positions[runs[:-1]], positions[runs[1:] - 1] + 1


def reduce_sequences(
    combine: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each sequence to a single value, or zero if it is empty."""
    is_non_empty = offsets[:-1] < offsets[1:]
    results = np.zeros(len(is_non_empty), values.dtype)
    results[is_non_empty] = combine.reduceat(values, offsets[:-1][is_non_empty])
    return results


def balanced_chunks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of similar total size; each may exceed `limit` by under its last item."""
    offsets = sizes_to_offsets(sizes)
    n_chunks = max(1, -(-offsets[-1] // limit))
    return pairwise(run_offsets(offsets[:-1] * n_chunks // (offsets[-1] + 1)).tolist())


class KeyGroups(NamedTuple):
    """Distinct keys in ascending order, with the indices of the elements in each group."""

    keys: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-element values to one value per key."""
        return combine.reduceat(values[self.order], self.bounds[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter per-key values back to the elements, in their original order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes())
        return result

    def numbers(self) -> np.ndarray:
        """Return the index of each element's key in `keys`."""
        return self.spread(np.arange(len(self.keys)))

    def firsts(self) -> np.ndarray:
        """Return the index of each key's first occurrence."""
        return self.order[self.bounds[:-1]]


def group_hashes(keys: np.ndarray) -> KeyGroups:
    """Group hashes, given as unsigned 64-bit integers or as rows of them.

    The low bits of each hash are replaced with the element's index, so a plain sort can be used
    instead of the much slower argsort. In the rare case that distinct keys share their remaining
    high bits, a full lexsort corrects the order.
    """
    leading_hashes = keys if keys.ndim == 1 else keys[:, 0]
    index_bits = len(keys).bit_length()
    sort_keys = leading_hashes >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
    columns = np.atleast_2d(keys[order].T)
    offsets = run_offsets(*columns)
    if len(offsets) != len(run_offsets(sort_keys >> index_bits)):
        order = order[np.lexsort(columns[::-1])]
        offsets = run_offsets(*np.atleast_2d(keys[order].T))
    return KeyGroups(keys[order[offsets[:-1]]], order, offsets)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sequences into an Arrow binary column with one value per sequence."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a binary column, which must not contain nulls."""
    array = column.cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as varints (seven bits per byte), returning the bytes and value offsets."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more_bytes = values > 127
        data[positions] = (
            values.astype(np.uint8) & 127 | has_more_bytes.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more_bytes)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, offsets


def varint_bytes(values: np.ndarray) -> bytes:
    """Encode integers as a single binary value that `unpack_varints` can decode."""
    return pack_varints(values)[0].tobytes()


def unpack_varints(packed: bytes | np.ndarray) -> np.ndarray:
    """Decode integers encoded by `pack_varints`."""
    data = np.frombuffer(packed, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return values


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key spans multiple batches."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered_batches, batch])
        last_key_start = int(run_offsets(table[key].to_numpy())[-2])
        if last_key_start:
            yield table.slice(0, last_key_start)
        buffered_batches = table.slice(last_key_start).to_batches()
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
