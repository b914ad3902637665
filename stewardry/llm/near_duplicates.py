"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Deduplicate documents by shingle set, keeping one representative per set.
2. Index each representative by the (coordinate, value) pairs of its signature, and compute posting
   list lengths. Two signatures that collide in T of K coordinates must share one of their
   K - T + 1 shortest lists, so only that prefix is merged. Longer lists are skipped, and their
   collisions are counted from a signature sketch stored in each posting (Li, Lu and Lu, "Efficient
   merging and filtering algorithms for approximate string searches", 2008).
3. Put documents with enough collisions into a candidate group keyed by its minimum id. Verify edges
   within each group on the full shingle sets, keeping only those that merge separate components.
4. Compute connected components from the edges.

Candidate pairs are never materialized. Large groups are split into blocks, which are compared only
where their documents are not yet known to be connected, so a group of near duplicates takes linear
time. Only texts just below the similarity threshold for many others are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm import arrays, blocks, minhash
from stewardry.llm.minhash import SimilarityConfig
from stewardry.llm.tables import (
    DOCUMENT_KEY,
    intermediate_tables,
    with_document_key,
    exclude_documents,
)
from stewardry.llm.words import get_text_byte_sizes, iter_text_slices
from stewardry.operators.components import connected_components
from stewardry.operators.lookup import LookupTable
from stewardry.sources.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
)

# These limits bound per-task work and never affect the result. Posting lists over LONGEST_LIST
# become candidate groups without filtering. BLOCK_BYTES is the target text size per block,
# including a fixed overhead per text.
LONGEST_LIST = 1024
BLOCK_BYTES = 2 << 20
_BYTES_PER_TEXT = 4096

_FINGERPRINT_COLUMNS = ("set_hash", "second_set_hash")
_SIGNATURE_BLOCK_SCHEMA = pa.schema(
    {"doc_ids": blocks.INT64_LIST, "signatures": pa.binary()}
)
_POSTINGS_SCHEMA = pa.schema(
    {"list": pa.int64(), "doc_id": pa.int64(), "sketch": pa.binary()}
)

Batches = Iterable[pa.RecordBatch]


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        for rows in iter_text_slices(batch["text"], 1 << 20):
            shingles, offsets = minhash.shingle_sets(
                batch["text"][rows], similarity.shingle_words
            )
            signatures = minhash.signatures(shingles, offsets, similarity.coordinates)
            hash_sums = (
                arrays.reduce_sequences(np.add, x, offsets)
                for x in (shingles, arrays.mix_hash(shingles))
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in DOCUMENT_KEY},
                    "n_shingles": np.diff(offsets),
                    **{
                        name: total.view(np.int64)
                        for name, total in zip(_FINGERPRINT_COLUMNS, hash_sums)
                    },
                    "signature": arrays.pack_binary(
                        signatures, np.arange(len(offsets))
                    ),
                }
            )


def _make_signature_block(batch: pa.RecordBatch) -> Iterator[blocks.Block]:
    signatures = b"".join(batch["signature"].to_pylist())
    yield {"doc_ids": batch["doc_id"].to_pylist(), "signatures": signatures}


def _extract_coordinate_keys(block: blocks.Block) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(block["signatures"], np.uint64)
    return keys, np.ones(len(keys), np.int64)


def _prefix_postings(
    similarity: SimilarityConfig, block: blocks.Block, lengths: np.ndarray
) -> dict:
    """Return postings for each document's shortest posting lists, excluding singleton lists.

    The sketch stores one byte per coordinate, so it may overcount collisions but never undercounts.
    """
    signatures = np.frombuffer(block["signatures"], np.int64).reshape(
        -1, similarity.coordinates
    )
    lengths = lengths.reshape(signatures.shape)
    prefix_size = similarity.coordinates - similarity.min_collisions() + 1
    prefixes = np.argsort(lengths, axis=1, kind="stable")[:, :prefix_size]
    rows, cols = np.nonzero(np.take_along_axis(lengths, prefixes, axis=1) > 1)
    return {
        "list": signatures[rows, prefixes[rows, cols]],
        "doc_id": np.array(block["doc_ids"], np.int64)[rows],
        "sketch": arrays.pack_binary(
            signatures.astype(np.uint8)[rows], np.arange(len(rows) + 1)
        ),
    }


def _cluster_posting_lists(min_collisions: int, batches: Batches) -> Batches:
    for postings in arrays.rebatch_by_key(batches, "list"):
        sketches = arrays.unpack_binary(postings["sketch"])[0].reshape(
            len(postings), -1
        )
        representatives = minhash.find_collision_groups(
            postings["list"].to_numpy(), sketches, min_collisions
        )
        has_candidates = np.bincount(representatives)[representatives] > 1
        doc_ids = postings["doc_id"].to_numpy()
        yield pa.record_batch(
            {
                "circle": doc_ids[representatives[has_candidates]],
                "doc_id": doc_ids[has_candidates],
            }
        )


def _find_candidate_groups(
    signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each `doc_id` to candidate groups (`circle`) so every colliding pair shares one."""
    with intermediate_tables(signatures_df.sparkSession):
        deduplicated = signatures_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")
        )
        blocks_df = blocks.build_blocks(
            deduplicated, _make_signature_block, _SIGNATURE_BLOCK_SCHEMA
        )
        materialized_blocks, n_sets = materialize_with_metrics(
            blocks_df, F.sum(F.size("doc_ids"))
        )
        n_postings = (n_sets or 0) * similarity.coordinates
        key_counts = blocks.combine_by_key(
            materialized_blocks, _extract_coordinate_keys, np.add, n_postings
        )
        postings = materialize(
            key_counts.map(partial(_prefix_postings, similarity), _POSTINGS_SCHEMA)
        )

        list_stats = postings.groupBy("list").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("circle")
        )
        long_lists = LookupTable.of(
            list_stats.filter(F.col("n") > LONGEST_LIST).drop("n")
        )
        cluster_postings = partial(_cluster_posting_lists, similarity.min_collisions())
        filtered = (
            long_lists.join_to(postings, ["list"], ["doc_id"], "anti")
            .repartition("list")
            .sortWithinPartitions("list", "doc_id")
            .mapInArrow(cluster_postings, "circle long, doc_id long")
        )
        unfiltered = long_lists.join_to(postings, ["list"], ["doc_id"]).select(
            "circle", "doc_id"
        )
        return materialize(filtered.union(unfiltered).distinct())


def _compare_within_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for table in arrays.rebatch_by_key(batches, "tile"):
        tile_offsets = arrays.run_offsets(table["tile"].to_numpy())
        tile_bytes = arrays.reduce_sequences(
            np.add, get_text_byte_sizes(table["text"]), tile_offsets
        )
        for start_tile, end_tile in arrays.balanced_chunks(tile_bytes, 1 << 20):
            rows = table[tile_offsets[start_tile] : tile_offsets[end_tile]]
            comparer = minhash.SetComparer(rows["text"], similarity)
            labels = rows["label"].to_numpy()
            new_labels = labels.copy()
            for start, end in pairwise(
                (
                    tile_offsets[start_tile : end_tile + 1] - tile_offsets[start_tile]
                ).tolist()
            ):
                comparer.merge(new_labels, start, end)
            yield pa.record_batch(
                {
                    "a": new_labels[new_labels != labels],
                    "b": labels[new_labels != labels],
                }
            )


def _find_duplicate_edges(
    members: DataFrame, tiles: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges between labels to connect all near duplicates that share a tile."""
    return (
        members.select("circle", "label", "text", F.explode(tiles).alias("place"))
        .select(F.xxhash64("circle", "place").alias("tile"), "label", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "label")
        .mapInArrow(partial(_compare_within_tiles, similarity), "a long, b long")
        .distinct()
    )


def _salted_block_id(count: Column | str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), count)


def _find_edges_within_blocks(
    members: DataFrame, large_groups: LookupTable, similarity: SimilarityConfig
) -> DataFrame:
    """Find near-duplicate edges within each block.

    A small group is a single block. A large group is hash-partitioned twice with different salts,
    so that overlapping blocks connect its documents.
    """
    salted_block_ids = F.array(
        _salted_block_id("n_blocks"),
        F.col("n_blocks") + _salted_block_id("n_blocks", 1),
    )
    tiles = F.when(F.col("n_blocks").isNull(), F.array(F.lit(0))).otherwise(
        salted_block_ids
    )
    with_block_counts = large_groups.join_to(members, ["circle"], ["doc_id"], "left")
    return _find_duplicate_edges(
        with_block_counts.withColumn("label", F.col("doc_id")), tiles, similarity
    )


def _find_edges_across_blocks(
    members: DataFrame,
    large_groups: LookupTable,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """In each large group, compare documents outside the largest component with all members."""
    labelled = materialize(
        large_groups.join_to(members, ["circle"], ["doc_id"], "semi")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .withColumn("label", F.coalesce("component", "doc_id"))
    )
    total_weight = F.sum("weight")
    main_weight = F.max("weight")
    layouts = LookupTable.of(
        labelled.groupBy("circle", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("circle")
        .agg(
            F.max_by("label", F.struct("weight", "label")).alias("main"),
            F.ceil(main_weight / BLOCK_BYTES).alias("n_main"),
            F.ceil((total_weight - main_weight) / BLOCK_BYTES).alias("n_rest"),
        )
        .filter("n_rest > 0")
    )
    is_main = F.col("label") == F.col("main")
    n_rest = F.col("n_rest")
    block_id = F.when(is_main, n_rest + _salted_block_id("n_main")).otherwise(
        _salted_block_id("n_rest")
    )
    n_block_pairs = F.when(is_main, n_rest).otherwise(n_rest + F.col("n_main"))
    tiles = F.transform(
        F.sequence(F.lit(0), n_block_pairs - 1),
        lambda other_id: F.sort_array(F.array(block_id, other_id)),
    )
    return _find_duplicate_edges(
        layouts.join_to(labelled, ["circle"], ["doc_id"]), tiles, similarity
    )


def _find_duplicate_components(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each representative (`node`) that has a near-duplicate edge."""
    weight = F.octet_length("text").cast("long") + _BYTES_PER_TEXT
    members = materialize(
        texts.filter("text IS NOT NULL")
        .join(candidates.hint("merge"), "doc_id")
        .select("circle", "doc_id", "text", weight.alias("weight"))
    )
    block_counts = members.groupBy("circle").agg(
        F.ceil(F.sum("weight") / BLOCK_BYTES).alias("n_blocks")
    )
    large_groups = LookupTable.of(block_counts.filter("n_blocks > 1"))
    components = materialize(
        connected_components(
            _find_edges_within_blocks(members, large_groups, similarity)
        )
    )
    if large_groups.size:
        cross_block_edges, n_edges = materialize_counting(
            _find_edges_across_blocks(members, large_groups, components, similarity)
        )
        if n_edges:
            return materialize(
                connected_components(cross_block_edges.union(components))
            )
    return components


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document key, `n_shingles`, `component_id` and `kept` flag for each row.

    `component_id` is the minimum id among transitively connected near duplicates, and the document
    with that id is kept. A text with fewer words than the shingle size forms a single shingle.

    Rows whose text is null or has no words are never matched and always kept. The same applies to
    rows with a null id, which get a null component. Duplicate rows get the same result, and
    different texts with the same id are treated as one document. Other columns are ignored.
    """
    texts = with_document_key(docs).drop("document")
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    fields = ", ".join(
        f"{name} long" for name in (*DOCUMENT_KEY, "n_shingles", *_FINGERPRINT_COLUMNS)
    )
    with intermediate_tables(docs.sparkSession):
        signatures_df = materialize(
            texts.mapInArrow(
                partial(_compute_signatures, similarity), f"{fields}, signature binary"
            )
        )
        components = _find_duplicate_components(
            texts,
            _find_candidate_groups(signatures_df.filter(is_eligible), similarity),
            similarity,
        )
        min_ids = LookupTable.of(
            components.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        groups = LookupTable.of(
            signatures_df.filter(is_eligible)
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies"))
            .join(min_ids.join_to(components, ["component"], ["node"]), "node", "left")
            .filter("n_copies > 1 OR smallest IS NOT NULL")
            .select(
                *_FINGERPRINT_COLUMNS, F.coalesce("smallest", "node").alias("smallest")
            )
        )
        component_id = F.coalesce(F.when(is_eligible, F.col("smallest")), "doc_id")
        result = groups.join_to(
            signatures_df, _FINGERPRINT_COLUMNS, ["doc_id"], "left"
        ).select(
            *DOCUMENT_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            F.equal_null("doc_id", component_id).alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicate_groups`, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    )
