"""Corpus-wide aggregation for high-cardinality keys, on the order of one key per word.

Equivalent to a `groupBy` followed by a join back to the input, but without one row per key.
Documents are packed into blocks of bounded size. Each block pre-aggregates its values by key and
sends one binary row to each shard that owns some of its keys. Each shard aggregates the values it
receives and responds in request order, so the keys do not need to be shuffled back. A hot key
therefore costs one entry per block, and shard size stays constant because the number of shards
scales with the corpus.

Code that runs on executors must import this module's functions by name: the module object itself
cannot be serialized to executors that do not have the package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stewardry.llm import arrays
from stewardry.llm.words import iter_text_slices
from stewardry.sources.scratch import materialize_with_metrics

BLOCK_BYTES = 4 << 20
KEYS_PER_SHARD = 1 << 20

Block = dict[str, Any]
# Extracts a block's keys (hashes or rows of hashes) and an integer value for each.
KeyValueExtractor = Callable[[Block], tuple[np.ndarray, np.ndarray]]
# Computes a count from a shard's distinct keys and their aggregated values.
ShardCounter = Callable[[np.ndarray, np.ndarray], int]

INT64_LIST = pa.list_(pa.int64())
WORD_FIELDS = {
    "n_words": pa.int64(),
    "lengths": pa.binary(),
    "vocabulary": pa.binary(),
    "words": pa.binary(),
}


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into one slice per block."""
    return iter_text_slices(texts, BLOCK_BYTES)


def pack_words(hashes: np.ndarray, offsets: np.ndarray) -> Block:
    """Dictionary-encode word hash sequences as WORD_FIELDS; frequent words get shorter codes."""
    groups = arrays.group_hashes(hashes)
    frequency_order = np.argsort(-groups.sizes(), kind="stable")
    codes = np.empty_like(frequency_order)
    codes[frequency_order] = np.arange(len(codes))
    return {
        "n_words": len(hashes),
        "lengths": arrays.varint_bytes(np.diff(offsets)),
        "vocabulary": groups.keys[frequency_order].tobytes(),
        "words": arrays.varint_bytes(groups.spread(codes)),
    }


def unpack_word_offsets(block: Block) -> np.ndarray:
    """Decode the sequence offsets stored by `pack_words`."""
    return arrays.sizes_to_offsets(arrays.unpack_varints(block["lengths"]))


def unpack_word_hashes(block: Block) -> np.ndarray:
    """Decode the word hashes stored by `pack_words`."""
    return np.frombuffer(block["vocabulary"], np.uint64)[
        arrays.unpack_varints(block["words"])
    ]


def build_blocks(
    rows: DataFrame,
    block_builder: Callable[[pa.RecordBatch], Iterable[Block]],
    schema: pa.Schema,
) -> DataFrame:
    """Build blocks from each batch and add a `block` ID. Materialize the result for stable IDs."""

    def generate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_builder(batch):
                yield pa.RecordBatch.from_pylist([block], schema)

    blocks = rows.mapInArrow(generate_blocks, from_arrow_schema(schema))
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_shard_requests(
    question: KeyValueExtractor,
    combine: np.ufunc,
    shards: range,
    n_shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each block's values by key for the given shards. Keys are range-partitioned."""
    range_width = min(2**64 // n_shards + 1, 2**64 - 1)

    def get_shard_ids(keys: np.ndarray) -> np.ndarray:
        return np.minimum(
            (keys if keys.ndim == 1 else keys[:, 0]) // range_width, n_shards - 1
        )

    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            keys, values = question(block)
            shard_ids = get_shard_ids(keys)
            selected_indices = np.flatnonzero(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )
            groups = arrays.group_hashes(keys[selected_indices])
            data, value_offsets = arrays.pack_varints(
                groups.reduce(combine, values[selected_indices])
            )
            shard_ids = get_shard_ids(groups.keys).view(np.int64)
            shard_offsets = arrays.run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[shard_offsets[:-1]],
                    "block": np.full(len(shard_offsets) - 1, block["block"]),
                    "keys": arrays.pack_binary(groups.keys, shard_offsets),
                    "values": arrays.pack_binary(data, value_offsets[shard_offsets]),
                }
            )


def _reduce_shard_requests(
    combine: np.ufunc, tally: ShardCounter | None, requests: pa.Table
) -> pa.Table:
    """Aggregate one shard's requests and return the combined value for each requested key."""
    values = arrays.unpack_varints(arrays.unpack_binary(requests["values"])[0])
    key_bytes, byte_offsets = arrays.unpack_binary(requests["keys"])
    keys = key_bytes.view(np.uint64).reshape(len(values), -1)
    groups = arrays.group_hashes(keys[:, 0] if keys.shape[1] == 1 else keys)
    totals = groups.reduce(combine, values)
    data, value_offsets = arrays.pack_varints(groups.spread(totals))
    counts = np.zeros(len(requests), np.int64)
    counts[0] = tally(groups.keys, totals) if tally else 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "totals": arrays.pack_binary(
                data, value_offsets[byte_offsets // keys[0].nbytes]
            ),
            "tally": counts,
        }
    )


@dataclass(frozen=True)
class AggregatedBlocks:
    """Blocks and the materialized corpus-wide aggregate for each of their keys."""

    blocks: DataFrame
    question: KeyValueExtractor
    replies: DataFrame
    tally: int

    def map(
        self, use: Callable[[Block, np.ndarray], dict], schema: pa.Schema
    ) -> DataFrame:
        """Apply `use` to each block and its keys' aggregated values to build the output columns."""
        extract_key_values = self.question

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            if not len(blocks) or not len(responses):
                return schema.empty_table()
            (block,) = blocks.to_pylist()
            totals = arrays.unpack_varints(
                arrays.unpack_binary(responses.sort_by("shard")["totals"])[0]
            )
            aggregated_values = arrays.group_hashes(
                extract_key_values(block)[0]
            ).spread(totals)
            return pa.table(use(block, aggregated_values), schema)

        cogrouped = self.blocks.groupBy("block").cogroup(self.replies.groupBy("block"))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def combine_by_key(
    blocks: DataFrame,
    question: KeyValueExtractor,
    combine: np.ufunc,
    n_keys: int,
    n_passes: int = 1,
    tally: ShardCounter | None = None,
) -> AggregatedBlocks:
    """Aggregate values by key across all blocks, which must already be materialized.

    `n_keys` is an upper bound on the total number of keys the blocks emit. Each pass shuffles only
    `1 / n_passes` of the keys.
    """
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    shards_per_pass = max(parallelism, -(-n_keys // (KEYS_PER_SHARD * n_passes)))

    def reduce_shard(requests: pa.Table) -> pa.Table:
        return _reduce_shard_requests(combine, tally, requests)

    def run_pass(pass_index: int) -> tuple[DataFrame, int | None]:
        shards = range(pass_index * shards_per_pass, (pass_index + 1) * shards_per_pass)
        requests_df = blocks.mapInArrow(
            partial(
                _build_shard_requests,
                question,
                combine,
                shards,
                n_passes * shards_per_pass,
            ),
            "shard long, block long, keys binary, values binary",
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            reduce_shard, "shard long, block long, totals binary, tally long"
        )
        return materialize_with_metrics(responses_df, F.sum("tally"))

    response_dfs, counts = zip(*map(run_pass, range(n_passes)))
    return AggregatedBlocks(
        blocks,
        question,
        reduce(DataFrame.union, response_dfs),
        sum(filter(None, counts)),
    )
