"""Passage-level deduplication: remove long passages that occur in an earlier document.

Recompression assigns each word window an anchor, a high-level symbol shared by identical windows.
There are about a tenth as many anchors as words, and counting them across the corpus finds the
candidate duplicates with no false negatives. Only candidate windows are then verified, using a
128-bit fingerprint of all their words, which also identifies the first document containing each.
No pairwise document comparison is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stewardry.llm import arrays, blocks
from stewardry.llm.blocks import (
    block_slices,
    pack_words,
    unpack_word_offsets,
    unpack_word_hashes,
)
from stewardry.llm.recompression import window_anchors
from stewardry.llm.tables import (
    DOCUMENT_KEY,
    intermediate_tables,
    join_documents,
    with_document_key,
)
from stewardry.llm.words import split_words, hash_windows, find_window_starts
from stewardry.sources.scratch import materialize, materialize_with_metrics

_SEQUENCE_FIELDS = {
    "doc_id": blocks.INT64_LIST,
    "text_hash": blocks.INT64_LIST,
    **blocks.WORD_FIELDS,
}
_TEXT_BLOCK_SCHEMA = pa.schema(
    {**_SEQUENCE_FIELDS, "anchors": pa.binary(), "anchor_windows": pa.binary()}
)
_PASSAGE_BLOCK_SCHEMA = pa.schema(
    {**_SEQUENCE_FIELDS, "first_word": pa.binary(), "block": pa.int64()}
)
_SPAN_SCHEMA = pa.schema(dict.fromkeys((*DOCUMENT_KEY, "start", "end"), pa.int64()))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
)


def _make_anchored_blocks(
    width: int, rounds: int, batch: pa.RecordBatch
) -> Iterator[blocks.Block]:
    """Yield blocks of texts with their run-length encoded window anchors."""
    for row_slice in block_slices(batch["text"]):
        words = split_words(batch["text"][row_slice])
        hashes = words.hashes()
        starts, window_counts = find_window_starts(words.bounds, width)
        anchors = window_anchors(hashes, starts, width, rounds)
        run_offsets = arrays.run_offsets(
            anchors, arrays.sequence_indices(window_counts)
        )
        yield {
            **{name: batch[name][row_slice].to_pylist() for name in DOCUMENT_KEY},
            **pack_words(hashes, words.bounds),
            "anchors": anchors[run_offsets[:-1]].tobytes(),
            "anchor_windows": arrays.varint_bytes(np.diff(run_offsets)),
        }


def _extract_anchors(block: blocks.Block) -> tuple[np.ndarray, np.ndarray]:
    anchors = np.frombuffer(block["anchors"], np.uint64)
    return anchors, np.ones(len(anchors), np.int64)


def _get_document_keys(
    block: blocks.Block, sequence_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        name: np.array(block[name], np.int64)[sequence_indices] for name in DOCUMENT_KEY
    }


def _extract_candidate_passages(
    width: int, block: blocks.Block, anchor_counts: np.ndarray
) -> dict:
    """Return a block of the passages covered by windows whose anchor occurs more than once."""
    offsets = unpack_word_offsets(block)
    is_candidate = np.repeat(
        anchor_counts > 1, arrays.unpack_varints(block["anchor_windows"])
    )
    text_indices, starts, ends = arrays.find_consecutive_runs(
        find_window_starts(offsets, width)[0][is_candidate], offsets
    )
    sizes = ends - starts + width - 1
    hashes = unpack_word_hashes(block)[arrays.concat_ranges(starts, sizes)]
    passages = {
        **_get_document_keys(block, text_indices),
        **pack_words(hashes, arrays.sizes_to_offsets(sizes)),
        "first_word": arrays.varint_bytes(starts - offsets[text_indices]),
        "block": block["block"],
    }
    return {name: [value] for name, value in passages.items()}


def _fingerprint_windows(
    width: int, block: blocks.Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and document id of each window in a block of passages."""
    hashes = unpack_word_hashes(block)
    starts, window_counts = find_window_starts(unpack_word_offsets(block), width)
    halves = [
        hash_windows(values, width)[starts]
        for values in (hashes, arrays.mix_hash(hashes))
    ]
    return (
        np.stack(halves, axis=1),
        _get_document_keys(block, arrays.sequence_indices(window_counts))["doc_id"],
    )


def _find_block_repeated_spans(
    width: int, block: blocks.Block, first_doc_ids: np.ndarray
) -> dict:
    """Return the word spans covered by windows seen in earlier documents. Spans may overlap."""
    offsets = unpack_word_offsets(block)
    window_starts, window_counts = find_window_starts(offsets, width)
    is_duplicate = (
        first_doc_ids
        < _get_document_keys(block, arrays.sequence_indices(window_counts))["doc_id"]
    )
    passage_indices, starts, ends = arrays.find_consecutive_runs(
        window_starts[is_duplicate], offsets
    )
    shift = (arrays.unpack_varints(block["first_word"]) - offsets[:-1])[passage_indices]
    return {
        **_get_document_keys(block, passage_indices),
        "start": starts + shift,
        "end": ends + shift + width - 1,
    }


def find_repeated_spans(
    docs: DataFrame, window_words: int = 50, rounds: int = 4
) -> DataFrame:
    """Return the document key and word range [`start`, `end`) of each run of duplicate windows.

    A window is a duplicate if it also occurs in a document with a smaller id. The number of
    recompression `rounds` only affects how much is verified; 4 suits windows of about 50 words.
    """
    spark = docs.sparkSession
    texts_df = with_document_key(docs).drop("document").where("doc_id IS NOT NULL")
    with intermediate_tables(spark):
        with intermediate_tables(spark):
            anchored_df, anchor_bytes = materialize_with_metrics(
                blocks.build_blocks(
                    texts_df,
                    partial(_make_anchored_blocks, window_words, rounds),
                    _TEXT_BLOCK_SCHEMA,
                ),
                F.sum(F.octet_length("anchors")),
            )
            anchor_counts = blocks.combine_by_key(
                anchored_df, _extract_anchors, np.add, (anchor_bytes or 0) // 8
            )
            passages_df, n_words = materialize_with_metrics(
                anchor_counts.map(
                    partial(_extract_candidate_passages, window_words),
                    _PASSAGE_BLOCK_SCHEMA,
                ),
                F.sum("n_words"),
            )
        fingerprint_fn = partial(_fingerprint_windows, window_words)
        first_doc_ids = blocks.combine_by_key(
            passages_df, fingerprint_fn, np.minimum, n_words or 0
        )
        return materialize(
            first_doc_ids.map(
                partial(_find_block_repeated_spans, window_words), _SPAN_SCHEMA
            )
        )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, str]:
    words = (text or b"").split()
    kept_words = []
    cursor = 0
    for span in spans or ():
        kept_words += words[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words).decode(errors="replace"),
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, rounds: int = 4
) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, `n_words`, `n_removed` and `kept_text` per row.

    Words are split on whitespace, compared without normalization and rejoined with single spaces.
    A word is removed if it is in a window that also occurs in a document with a smaller id. Windows
    are matched against the original input, so repeats within the first document are kept, and texts
    shorter than a window keep all their words.

    Null text has no words and produces an empty string. Rows that share an id are not deduplicated
    against each other. Rows with a null id keep all their words and do not affect other rows. Other
    columns are ignored.
    """
    spans_df = (
        find_repeated_spans(docs, window_words, rounds)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        return pa.array(
            map(_remove_spans, encoded, spans.to_pylist()),
            _REMOVAL_RESULT_TYPE,
            size=len(texts),
        )

    joined_df = join_documents(
        with_document_key(docs).drop("document"), spans_df, "left"
    )
    deduplicated_df = joined_df.select(
        "doc_id", remove_spans_udf("text", "spans").alias("rest")
    )
    return deduplicated_df.select("doc_id", "rest.*")
