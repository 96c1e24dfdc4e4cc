"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Vectors are hash-partitioned into shards and queries into batches, and each task searches one shard for one batch.
Within a shard, vectors are reordered so that similar ones are adjacent, then split into contiguous blocks. Each query
visits the blocks in descending order of score upper bound, until the bound falls below its current k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.llm.documents import deduplicate_by_id
from hoopledger.llm.staging import staged
from hoopledger.scratch import write_scratch_table

_NO_SCORE = np.iinfo(np.int64).min + 1
# Below this squared norm, the inner product of two vectors cannot overflow a long.
_MAX_SQUARED_LENGTH = 9.2e18
_POWER_ITERATIONS = 3


@dataclass(frozen=True)
class SearchLayout:
    """Block, shard and query batch sizes. These affect speed and memory use, but not the result."""

    block_rows: int = 64
    shard_rows: int = 16_384
    batch_queries: int = 4_096


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where it is null, non-finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@staged
def top_k_search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties go to the smaller ``vec_id``. With ``exclude_own``, a
    query never matches the row with its own id. Shorter vectors are zero-padded.

    Vectors are dropped if they are null, contain a null, or have a norm large enough to overflow a score. Rows with a
    null id are dropped, and the rest are deduplicated by id, keeping the greatest vector.
    """
    corpus = _get_valid_vectors(corpus)
    queries = _get_valid_vectors(queries)
    num_shards = corpus.count() // layout.shard_rows + 1
    num_batches = queries.count() // layout.batch_queries + 1

    def partition_and_replicate(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.groupBy("shard", "batch")

    def search_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_ids = batch["vec_id"].to_numpy()
        vectors, query_vectors = _to_padded_matrices(shard["vector"], batch["vector"])
        index = BlockIndex.build(shard["vec_id"].to_numpy(), vectors, layout.block_rows)
        scores, ids, _ = index.search(
            query_vectors, k, query_ids if exclude_own else None
        )
        found = scores > _NO_SCORE
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(found)[0]],
                "vec_id": ids[found],
                "score": scores[found],
            }
        )

    shard_top_k = (
        partition_and_replicate(corpus, "shard", num_shards, "batch", num_batches)
        .cogroup(
            partition_and_replicate(queries, "batch", num_batches, "shard", num_shards)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class BlockIndex:
    """Block-max index holding each block's ids, filled-slot mask, forward index and per-dimension maxima and minima."""

    ids: np.ndarray
    filled: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> BlockIndex:
        """Split the vectors into blocks in input order or similarity order, whichever gives tighter bounds."""
        slots = np.arange(0, len(ids), block_rows)[:, None] + np.arange(block_rows)
        input_order = np.arange(len(ids))
        padded = np.minimum(slots, len(ids) - 1)
        candidates = [
            order[padded]
            for order in (
                input_order,
                _order_by_similarity(vectors, input_order, block_rows),
            )
        ]
        rows = min(
            candidates, key=lambda candidate: np.ptp(vectors[candidate], axis=1).sum()
        )
        forward = vectors[rows]
        return cls(
            ids[rows],
            slots == padded,
            forward,
            forward.max(axis=1),
            forward.min(axis=1),
        )

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound for each query and block. Negative weights use the dimension's minimum."""
        weights = queries.astype(np.float64)
        bounds = (
            np.maximum(weights, 0) @ self.maxima.T
            + np.minimum(weights, 0) @ self.minima.T
        )
        rounding_error = (
            1e-12
            * np.abs(weights).sum(axis=1, keepdims=True)
            * np.abs(self.forward).max(initial=0)
        )
        return bounds + rounding_error

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` scores and ids for each query, and the total number of blocks scored.

        All queries advance through their ranked blocks together, in rounds of 1, 1, 2, 4, ... blocks. Queries that
        reach the same block in a round share one matrix multiplication.
        """
        bounds = self.upper_bounds(queries)
        order = np.argsort(-bounds, axis=1)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        blocks_scored = 0
        for blocks in np.split(
            order, 1 << np.arange(len(self.ids).bit_length()), axis=1
        ):
            is_candidate = np.zeros(bounds.shape, bool, order="F")
            np.put_along_axis(
                is_candidate,
                blocks,
                np.take_along_axis(bounds, blocks, 1) >= best_scores[:, -1:],
                1,
            )
            for block in np.flatnonzero(is_candidate.any(axis=0)):
                rows = np.flatnonzero(is_candidate[:, block])
                rows = rows[bounds[rows, block] >= best_scores[rows, -1]]
                blocks_scored += len(rows)
                ids = self.ids[block, self.filled[block]]
                products = self.forward[block, : len(ids)] @ queries[rows].T
                can_improve = products.max(axis=0) >= best_scores[rows, -1]
                rows = rows[can_improve]
                scores = products.T[can_improve].astype(np.int64)
                if excluded is not None:
                    scores[ids == excluded[rows, None]] = _NO_SCORE
                best_scores[rows], best_ids[rows] = _merge_top_k(
                    best_scores[rows], best_ids[rows], scores, ids
                )
        return best_scores, best_ids, blocks_scored


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    block_scores: np.ndarray,
    block_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one block's scores and ids into each query's running top k."""
    scores = np.hstack([best_scores, block_scores])
    ids = np.hstack([best_ids, np.broadcast_to(block_ids, block_scores.shape)])
    top_indices = np.lexsort((ids, -scores))[:, : best_scores.shape[1]]
    return np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
        ids, top_indices, 1
    )


def _order_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order ``rows`` by recursive bisection, so that blocks have tight bounds regardless of id order.

    Each subset is sorted along its principal axis and split at the block boundary that best separates the two sides.
    Each side gets at least an eighth of the rows, which keeps the recursion shallow.
    """
    if len(rows) <= block_rows:
        return rows
    projections = _project_on_principal_axis(vectors[rows])
    order = np.argsort(projections, kind="stable")
    splits = np.arange(block_rows, len(rows), block_rows)
    splits = splits[len(splits) // 8 : len(splits) - len(splits) // 8]
    separation = np.cumsum(projections[order])[splits - 1] ** 2 / (
        splits * (len(rows) - splits)
    )
    sides = np.split(rows[order], [splits[separation.argmax()]])
    return np.concatenate(
        [_order_by_similarity(vectors, side, block_rows) for side in sides]
    )


def _project_on_principal_axis(vectors: np.ndarray) -> np.ndarray:
    """Project the centred vectors onto their first principal axis, approximated by power iteration."""
    centred = vectors - vectors.mean(axis=0, dtype=np.float64)
    axis = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(_POWER_ITERATIONS):
        axis = (centred @ axis) @ centred
        axis /= np.linalg.norm(axis) or 1.0
    return centred @ axis


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    stored = write_scratch_table(
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    )
    squared_length = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicate_by_id(stored, "vec_id", "vector").filter(
        squared_length < _MAX_SQUARED_LENGTH
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert columns to zero-padded matrices of equal width, in the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(length.max(initial=0) for length in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    max_squared_length = max(
        (matrix * matrix).sum(axis=1).max(initial=0) for matrix in matrices
    )
    exact_dtype = (
        np.float32
        if max_squared_length < 2**24
        else np.float64 if max_squared_length < 2**53 else np.int64
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
