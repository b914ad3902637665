"""Incremental token counts, updated from an edit log without re-encoding whole documents.

`build_trees` encodes a corpus once and returns an ordinary table that can be persisted. Pass it to
`apply_edits` with a batch of edits, then use that result as the input for the next batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stewardry.llm.token_trees import Segmenter, TokenTree, read_ranks

TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "original_tokens": pa.int64(),
        "n_edits": pa.int64(),
        "reencoded_chars": pa.int64(),
        "last_edit_id": pa.int64(),
    }
)
_EDIT_TYPES = {
    "edit_id": "long",
    "offset": "long",
    "deleted": "long",
    "inserted": "string",
}
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary and the approximate number of characters per tree leaf."""

    ranks: dict[bytes, int]
    segment_chars: int = 256

    @classmethod
    def load(cls, path: str | None = None, segment_chars: int = 256) -> Tokenizer:
        """Load a tiktoken rank file, defaulting to `byte_bpe_50k.tiktoken` in TOKENIZER_DIR."""
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
        return cls(read_ranks(path), segment_chars)

    def segmenter(self) -> Segmenter:
        return Segmenter(self.ranks, self.segment_chars)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _trees_to_batches(
    trees: Iterable[tuple[dict, TokenTree]],
) -> Iterator[pa.RecordBatch]:
    """Serialize each row and the current state of its tree into Arrow record batches."""
    rows, n_chars = [], 0
    for row, tree in trees:
        sums = {"char_sums": tree.char_sums, "token_sums": tree.token_sums}
        rows.append({**row, **sums, "text": tree.text(), "n_tokens": tree.n_tokens()})
        n_chars += tree.char_sums[1]
        if len(rows) == _ROWS_PER_BATCH or n_chars > 1 << 22:
            yield pa.RecordBatch.from_pylist(rows, TREE_SCHEMA)
            rows, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, TREE_SCHEMA)


def build_trees(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's `doc_id`, `text`, tree and `n_tokens` in TREE_SCHEMA, without a shuffle.

    Null text is treated as empty. Duplicate rows and rows with null ids each get their own tree.
    Other columns are ignored.
    """

    def build_partition_trees(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, TokenTree]]:
        segmenter = tokenizer.segmenter()
        for row in _iter_rows(batches):
            tree = TokenTree.of(row["text"] or "", segmenter)
            row.update(original_tokens=tree.n_tokens(), n_edits=0, reencoded_chars=0)
            yield row, tree

    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts_df.mapInArrow(
        lambda batches: _trees_to_batches(build_partition_trees(batches)),
        from_arrow_schema(TREE_SCHEMA),
    )


def _apply_document_edits(
    rows: Iterable[dict], segmenter: Segmenter
) -> Iterator[tuple[dict, TokenTree]]:
    """Load the trees for one `doc_id`, then apply its edits without holding them all in memory."""
    trees = []
    for row in rows:
        if row["edit_id"] is None:
            trees.append(
                (row, TokenTree(row["text"], row["char_sums"], row["token_sums"]))
            )
            if row["doc_id"] is None:
                yield trees.pop()
            continue
        edit_args = (row["offset"], row["deleted"] or 0, row["inserted"] or "")
        for state, tree in trees:
            if state["last_edit_id"] is None or state["last_edit_id"] < row["edit_id"]:
                state["reencoded_chars"] += tree.edit(*edit_args, segmenter)
                state["n_edits"] += 1
                state["last_edit_id"] = row["edit_id"]
    yield from trees


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply edits to the trees and update the cumulative `n_edits` and `reencoded_chars`.

    Edits are applied per `doc_id` in `edit_id` order. Each replaces `deleted` characters with the
    `inserted` text, starting at code point `offset` of the text left by the preceding edits.

    Edits up to a tree's `last_edit_id` are skipped, so redelivery is idempotent. If different edits
    share an id, only the first by offset, deleted and inserted is applied. Ranges are clamped to
    the text. A null `deleted` is treated as 0 and a null `inserted` as empty. Edits with a null id
    or offset, or for an unknown document, are ignored, as are other columns.
    """
    edit_cols = [
        F.col(name).cast(dtype)
        for name, dtype in {"doc_id": "long", **_EDIT_TYPES}.items()
    ]
    valid_edits_df = edits.select(*edit_cols).dropna(
        subset=["doc_id", "edit_id", "offset"]
    )

    def apply_partition_edits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, TokenTree]]:
        segmenter = tokenizer.segmenter()
        for _, rows in groupby(_iter_rows(batches), itemgetter("doc_id")):
            yield from _apply_document_edits(rows, segmenter)

    return (
        trees.select(*TREE_SCHEMA.names)
        .unionByName(valid_edits_df, allowMissingColumns=True)
        .repartition(F.coalesce("doc_id", F.xxhash64("text")))
        .sortWithinPartitions("doc_id", *_EDIT_TYPES)
        .mapInArrow(
            lambda batches: _trees_to_batches(apply_partition_edits(batches)),
            from_arrow_schema(TREE_SCHEMA),
        )
    )
