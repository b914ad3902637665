"""The array and word helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardry.llm import arrays
from stewardry.llm.words import split_words, hash_windows
from tests.llm.corpora import split

fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_survive_a_round_trip(values):
    packed = arrays.varint_bytes(np.array(values, np.int64))
    assert arrays.unpack_varints(packed).tolist() == values


@fast_settings
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 2**40, 2**64 - 1]), st.integers(0, 2)))
)
def test_hashes_that_differ_only_in_low_bits_or_their_second_half_are_told_apart(pairs):
    keys = np.array(pairs, np.uint64).reshape(-1, 2)
    for given_keys in (keys, keys[:, 0]):
        groups = arrays.group_hashes(given_keys)
        assert np.array_equal(groups.keys, np.unique(given_keys, axis=0))
        assert np.array_equal(groups.keys[groups.numbers()], given_keys)


@fast_settings
@given(st.lists(st.none() | st.text("ab\0é😀 \n\x0b\x1c", max_size=40)))
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    found = split_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split(text)]
    assert np.diff(found.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(found.hashes()))
        == len(set(zip(words, found.hashes())))
    )


@fast_settings
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_windows_have_equal_hashes_exactly_if_they_are_equal(values, width):
    hashes = hash_windows(arrays.mix_hash(np.array(values, np.uint64)), width)
    windows = [tuple(values[at : at + width]) for at in range(len(values) - width + 1)]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_a_group_that_spans_batches_is_handed_over_whole():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    tables = arrays.rebatch_by_key(batches, "key")
    assert [table["key"].to_pylist() for table in tables] == [[1], [2, 2, 2], [3]]
