"""Bloom filters that exclude rows whose key is definitely not in a key set, without a shuffle.

Each key sets a few bits in one word of a size-bounded, broadcast bitmap. False positives are
possible, so matching rows still need an exact join or aggregation; non-matching rows never do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.lookup import LookupTable, get_broadcast_threshold
from stewardry.sources.scratch import materialize_with_metrics

_MOST_WORDS = 1 << 20
_WORD_BYTES = 24
# A row matches only if all its bits are set, so false positives stay rare with millions of keys.
_BITS_PER_KEY = 4


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return the index of a hash's 64-bit word and its bitmask within that word."""
    offsets = (
        F.pmod(F.shiftright(key_hash, 6 * n), 64).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), _MOST_WORDS)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    word_index, mask = _place(F.col("key_hash"))
    return hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the `keys` columns, with its bitmap stored in `words`."""

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a Bloom filter from the keys in `rows`."""
        return cls(
            _build_bitmap(rows.select(F.xxhash64(*keys).alias("key_hash"))), keys
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter | None:
        """Build a filter of duplicate keys, or return None if there are too many for it to help."""
        key_counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
        words, word_count, set_bit_count = materialize_with_metrics(
            _build_bitmap(key_counts.filter("count > 1")),
            F.count("*"),
            F.sum(F.bit_count("_bits")),
        )
        can_broadcast = word_count * _WORD_BYTES <= get_broadcast_threshold(
            rows.sparkSession
        )
        false_positive_rate = (
            (set_bit_count or 0) / (_MOST_WORDS * 64)
        ) ** _BITS_PER_KEY
        return cls(words, keys) if can_broadcast and false_positive_rate < 0.5 else None

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter, including false positives."""
        return self._sifted(rows, True)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter; the complement of `caught`."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        word_index, mask = _place(F.xxhash64(*self.keys))
        might_contain = F.zeroifnull("_bits").bitwiseAND(mask) == mask
        joined = rows.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        return joined.filter(might_contain == keep_matches).drop("_word", "_bits")


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `lookup`. Lookup keys must be unique and non-null."""
    # Use an inner join, because Spark would push a semi join below the Bloom filter.
    return (
        BloomFilter.of(lookup, keys).caught(rows).join(lookup.select(*keys), list(keys))
    )


def bloom_join(
    rows: DataFrame, lookup: LookupTable, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join to a lookup that few rows match, pre-filtering if it is too large to broadcast."""
    if lookup.size > get_broadcast_threshold(rows.sparkSession):
        rows = BloomFilter.of(lookup.rows, keys).caught(rows)
    return lookup.join_to(rows, keys, salt_cols)
