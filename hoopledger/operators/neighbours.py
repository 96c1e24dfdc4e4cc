"""Approximate nearest-neighbour search using an inverted file (IVF) index.

Centroids are fitted on a sample of at most ``_MAX_SAMPLE`` vectors. Each point is assigned to the cell of its nearest
centroid and compared with all members of its ``_NUM_PROBES`` nearest cells. Each vector is therefore shuffled a fixed
number of times, regardless of the number of points. With at most ``_NUM_PROBES`` cells, the search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.scratch import write_scratch_table

_POINTS_PER_CELL = 1000
_NUM_PROBES = 12
_MAX_CELLS = 16_384
_MAX_SAMPLE = 65_536
_KMEANS_ITERATIONS = 4
# Large cells are split into shards of members and slices of queries; every slice is searched against every shard.
_SHARD_POINTS = 8000
_SLICE_POINTS = 50_000
_SCORE_BATCH_SIZE = 2**17


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_points: int = _POINTS_PER_CELL
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours with a different owner, or all of them if fewer exist.

    ``points`` has a unique long ``id``, a non-null ``owner`` and a ``vector`` of standardised doubles. It is read more
    than once, so it should be stored or checkpointed. ``cell_points`` is the target number of points per cell.
    Returns ``id, place, neighbour, distance``, with exact distances.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    points = points.selectExpr("id", "string(owner) AS owner", "vector")
    candidates = write_scratch_table(_cap_duplicate_vectors(points, k))
    centroids = _fit_centroids(candidates, cell_points)
    members = _assign_cells(
        candidates, centroids, dict.fromkeys(range(len(centroids))), 1
    )
    # A query skips cells containing only its own owner's points, so every probed cell has a candidate.
    sole_owners = (
        members.groupBy("cell")
        .agg(F.expr("if(min(owner) = max(owner), min(owner), NULL)"))
        .collect()
    )
    queries = _assign_cells(
        points.repartition(parallelism, "id"),
        centroids,
        dict(sorted(sole_owners)),
        max(_NUM_PROBES, k),
    )

    def count_splits(df: DataFrame, split_size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / split_size).alias(name))

    split_counts = F.broadcast(
        count_splits(members, _SHARD_POINTS, "shard").join(
            count_splits(queries, _SLICE_POINTS, "slice"), "cell"
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(split_counts, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64("id"), F.col(salt_col))
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    neighbours = (
        salt_and_replicate(members.withColumn("seeks", F.lit(False)), "shard", "slice")
        .unionByName(
            salt_and_replicate(
                queries.withColumn("seeks", F.lit(True)), "slice", "shard"
            )
        )
        .groupBy("cell", "shard", "slice")
        .applyInArrow(
            lambda cell: _search_cell(cell, k),
            "id long, neighbour long, distance double",
        )
    )
    ranked = neighbours.select(
        "id",
        _row_number(["id"], "distance", "neighbour").alias("place"),
        "neighbour",
        "distance",
    )
    return ranked.filter(F.col("place") <= k)


def _row_number(keys: list[str], *order_by: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def _cap_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Cap identical vectors at ``k`` per owner and ``2k`` in total, enough for ``k`` neighbours from other owners."""
    for keys, limit in ((["vector", "owner"], k), (["vector"], 2 * k)):
        points = (
            points.withColumn("number", _row_number(keys, "id"))
            .filter(F.col("number") <= limit)
            .drop("number")
        )
    return points


def _fit_centroids(points: DataFrame, cell_points: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations, sampling the vectors with the lowest hashes."""
    num_cells = min(math.ceil(points.count() / cell_points), _MAX_CELLS)
    if not num_cells:
        return np.empty((0, 0))
    sample = _to_vector_matrix(
        points.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(_MAX_SAMPLE)
        .toArrow()
    )
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        rows, nearest = _find_nearest_indices(
            sample, centroids, 1, np.zeros(len(sample), bool), np.ones(num_cells, bool)
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=num_cells)[:, None]
        np.add.at(sums, nearest, sample[rows])
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _assign_cells(
    points: DataFrame,
    centroids: np.ndarray,
    excluded_owners: dict[int, str | None],
    k: int,
) -> DataFrame:
    """Assign each point to its ``k`` nearest cells, returning one row per point and ``cell``.

    ``excluded_owners`` maps every eligible cell to the owner excluded from it, or to None.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.array(list(excluded_owners), np.int32)
        excluded = pa.array(list(excluded_owners.values()), pa.string())
        for batch in filter(len, batches):
            rows, nearest = _find_nearest_indices(
                _to_vector_matrix(batch),
                centroids[cells],
                k,
                *_encode_owners(batch["owner"], excluded),
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells[nearest])
            )

    assignments = write_scratch_table(
        points.mapInArrow(
            assign, "id long, owner string, vector array<double>, cells array<int>"
        )
    )
    return assignments.select(*points.columns, F.explode("cells").alias("cell"))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    queries = cell.filter(cell["seeks"])
    members = cell.filter(pc.invert(cell["seeks"])).sort_by("id")
    rows = nearest = np.empty(0, int)
    distances = np.empty(0)
    if len(queries) and len(members):
        query_vectors = _to_vector_matrix(queries)
        member_vectors = _to_vector_matrix(members)
        rows, nearest = _find_nearest_indices(
            query_vectors,
            member_vectors,
            k,
            *_encode_owners(queries["owner"], members["owner"]),
        )
        distances = np.linalg.norm(
            query_vectors[rows] - member_vectors[nearest], axis=1
        )
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "neighbour": members["id"].take(nearest),
            "distance": distances,
        }
    )


def _to_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(batch["vector"])).reshape(len(batch), -1)


def _encode_owners(
    query_owners: pa.Array, candidate_owners: pa.Array
) -> list[np.ndarray]:
    """Encode owners as integers, so that a query and a candidate share a code exactly when they share an owner."""
    categories = pc.unique(candidate_owners)
    return [
        np.asarray(pc.index_in(owners, categories).fill_null(-1))
        for owners in (query_owners, candidate_owners)
    ]


def _find_nearest_indices(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    query_owners: np.ndarray,
    candidate_owners: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays pairing each query, in order, with up to ``k`` nearest candidates of a different owner."""
    nearest = np.full((len(queries), min(k, len(candidates))), -1)
    squared_norms = (candidates**2).sum(axis=1)
    scaled_candidates = -2 * candidates.T
    batch_size = max(1, _SCORE_BATCH_SIZE // len(candidates))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        scores = queries[batch] @ scaled_candidates
        scores += squared_norms
        scores[query_owners[batch, None] == candidate_owners] = np.inf
        rows = np.arange(len(scores))
        for rank in range(nearest.shape[1]):
            best = scores.argmin(axis=1)
            nearest[batch, rank] = np.where(scores[rows, best] < np.inf, best, -1)
            scores[rows, best] = np.inf
    return np.nonzero(nearest >= 0)[0], nearest[nearest >= 0]
