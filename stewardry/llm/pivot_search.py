"""Exact top-k inner product search using a pivot table.

The index stores the distances from each vector to a few pivots. By the triangle inequality, the
largest difference between a query's and a vector's pivot distances is a lower bound on the distance
between them, which gives an upper bound on their inner product. Vectors are scored in descending
order of that bound until it falls below the k-th best score (Micó, Oncina and Vidal, "A new
version of the nearest-neighbour approximating and eliminating search algorithm", 1994).

Queries and vectors are cogrouped in bounded-size blocks, so neither side has to fit in memory.
Pruning works best on clustered vectors; on uniform high-dimensional data, nearly all are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.sources.scratch import materialize_with_metrics

_INITIAL_BATCH_SIZE = 32
_INT64_INFO = np.iinfo(np.int64)
# Relative tolerance used to widen the bounds; far larger than any floating-point rounding error.
_TOLERANCE = 1e-10


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class PivotTable:
    """Materialized index of `count` vectors with their `vec_id`, `vector` and pivot `distances`."""

    rows: DataFrame
    count: int
    pivots: np.ndarray


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    is_valid = F.forall("vector", lambda x: x.isNotNull()) & F.col(id_col).isNotNull()
    return df.filter(is_valid).select(
        F.col(id_col).cast("long"), F.col("vector").cast("array<long>")
    )


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding the rows to a common width."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with a row per vector and a column per pivot."""
    padded_pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots], axis=1
    )


def _select_farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, starting with the origin."""
    pivots = np.zeros((min(n_pivots, len(sample) + 1), sample.shape[1]))
    min_distances = np.full(len(sample), np.inf)
    for i in range(1, len(pivots)):
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, pivots[i - 1 : i])[:, 0]
        )
        pivots[i] = sample[min_distances.argmax()]
    return pivots


def build_pivot_table(
    vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 1024
) -> PivotTable:
    """Index each row's `vec_id` and integer `vector`, selecting pivots from `sample_rows` rows.

    Rows with a null id, vector or component are dropped. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    sample = valid_df.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    pivots = _select_farthest_first(_to_padded_matrix(sample["vector"]), n_pivots)

    @F.arrow_udf("array<double>")
    def pivot_distances_udf(lists: pa.Array) -> pa.Array:
        matrix = _pivot_distances(_to_padded_matrix(lists, pivots.shape[1]), pivots)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * len(pivots), matrix.ravel()
        )

    indexed_df = valid_df.withColumn("distances", pivot_distances_udf("vector"))
    return PivotTable(*materialize_with_metrics(indexed_df, F.count("*")), pivots)


class VectorBlock:
    """A block of the pivot table, held in memory by a single task."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.floats = vectors.astype(np.float64)
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.farthest = distances.max()
        self.squares = np.square(self.floats).sum(axis=1)
        self.evaluated = 0

    def _upper_bounds(self, query_sq_norm: float, distances: np.ndarray) -> np.ndarray:
        lower_bounds = np.abs(self.by_pivot - distances[:, None]).max(axis=0)
        lower_bounds = np.maximum(
            lower_bounds - _TOLERANCE * (self.farthest + distances.max()), 0
        )
        return np.maximum(
            ((self.squares + query_sq_norm) * (1 + _TOLERANCE) - lower_bounds**2) / 2,
            _INT64_INFO.min,
        )

    def _scores(
        self, indices: np.ndarray, query: np.ndarray, query_sq_norm: float
    ) -> np.ndarray:
        self.evaluated += len(indices)
        if query_sq_norm * self.squares[indices].max() < 2.0**104:
            return (self.floats[indices] @ query).astype(np.int64)
        exact_scores = self.vectors[indices].astype(object) @ query.astype(object)
        return exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def best(
        self, query: np.ndarray, distances: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors, skipping any with id `exclude_id`."""
        query_sq_norm = np.square(query, dtype=np.float64).sum()
        upper_bounds = self._upper_bounds(query_sq_norm, distances)
        candidates = np.argsort(-upper_bounds)
        candidates = candidates[self.ids[candidates] != exclude_id]
        ids = scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_BATCH_SIZE)
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate([scores, self._scores(batch, query, query_sq_norm)])
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                candidates = candidates[upper_bounds[candidates] >= kth_score]
            batch_size *= 2
        top_indices = np.lexsort((ids, ~scores))[:k]
        return ids[top_indices], scores[top_indices]


def _replicate_to_tiles(
    df: DataFrame, id_col: str, own_axis: tuple[str, int], other_axis: tuple[str, int]
) -> DataFrame:
    """Hash each row to one block on its own axis and replicate it to every block on the other."""
    return df.withColumn(
        own_axis[0], F.pmod(F.xxhash64(id_col), own_axis[1]).cast("int")
    ).withColumn(
        other_axis[0], F.explode(F.sequence(F.lit(0), F.lit(other_axis[1] - 1)))
    )


def top_k(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top k matches (`rank`, `vec_id`, `score`) per `query_id` and integer `vector`.

    Ties are broken by the smaller id. If there are fewer than k vectors, all are returned. Queries
    with a null id, vector or component are dropped. Queries are deduplicated, but duplicate rows in
    the table are separate candidates. Shorter vectors are zero-padded. Scores are exact and clamped
    to the int64 range.
    """
    queries_df, n_queries = materialize_with_metrics(
        _filter_valid_vectors(queries, "query_id").distinct(), F.count("*")
    )
    query_axis = ("query_block", max(1, -(-n_queries // block_rows)))
    vector_axis = ("vector_block", max(1, -(-table.count // block_rows)))
    pivots = table.pivots

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_vectors = _to_padded_matrix(query_table["vector"], pivots.shape[1])
        vectors = _to_padded_matrix(vector_table["vector"], query_vectors.shape[1])
        query_vectors = np.pad(
            query_vectors, ((0, 0), (0, vectors.shape[1] - query_vectors.shape[1]))
        )
        matches = [np.empty((3, 0), np.int64)]
        if len(vector_table):
            block = VectorBlock(
                vector_table["vec_id"].to_numpy(),
                vectors,
                _to_padded_matrix(vector_table["distances"]),
            )
            query_ids = query_table["query_id"].to_pylist()
            for query_id, query, distances in zip(
                query_ids, query_vectors, _pivot_distances(query_vectors, pivots)
            ):
                ids, scores = block.best(
                    query, distances, k, query_id if exclude_self else None
                )
                matches.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    tile_cols = (query_axis[0], vector_axis[0])
    matches_df = (
        _replicate_to_tiles(queries_df, "query_id", query_axis, vector_axis)
        .groupBy(*tile_cols)
        .cogroup(
            _replicate_to_tiles(table.rows, "vec_id", vector_axis, query_axis).groupBy(
                *tile_cols
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
