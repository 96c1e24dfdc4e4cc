"""Sum counts by key across blocks of data, and return to each block the totals for its keys.

This is a grouped sum joined back to its input, for inputs with about as many keys as the corpus has words. One row per
key would take several times the space of the text. Instead, each block sends one request of packed keys and counts to
each key shard, and receives only the totals, in request order. A key appears once per block, regardless of its
frequency.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.llm.arrays import lengths_to_offsets, differs_from_previous

REQUEST_SCHEMA = "block int, shard int, keys binary, counts binary"
REPLY_SCHEMA = "block int, shard int, counts binary, subtotals array<long>"

_GROUPS_PER_TASK = 3

# Maps a shard's distinct keys and their totals (one row per key) to the columns returned to the blocks.
Finalizer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a block's requests from distinct, ascending, uniform 64-bit ``keys``, each with a row of ``counts``."""
    shard_ids = (keys >> 32) * np.uint64(num_shards) >> 32
    starts = np.flatnonzero(differs_from_previous(shard_ids))
    row_offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block_id, np.int32),
            "shard": shard_ids[starts].astype(np.int32),
            "keys": _to_binary_array(keys, row_offsets * keys.itemsize),
            "counts": encode_varints(counts, row_offsets),
        }
    )


def repartition_by_index(df: DataFrame, index_col: str, count: int) -> DataFrame:
    """Repartition by an integer ``index_col`` below ``count``, keeping only a few groups per task at any scale."""
    num_partitions = max(
        -(-count // _GROUPS_PER_TASK),
        min(count, df.sparkSession.sparkContext.defaultParallelism),
    )
    return df.repartitionById(num_partitions, index_col)


def sum_by_key(
    requests: DataFrame, num_shards: int, finalizer: Finalizer | None = None
) -> DataFrame:
    """Sum the output of :func:`build_requests` by key. Decode each block's replies with :func:`read_replies`."""

    def sum_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("block")
        key_bytes, byte_offsets = _flatten_binary_column(shard["keys"])
        keys = key_bytes.view(np.uint64)
        order = np.argsort(keys)
        is_new_key = differs_from_previous(keys[order])
        starts = np.flatnonzero(is_new_key)
        totals = np.add.reduceat(
            decode_varints(shard["counts"]).reshape(len(keys), -1).take(order, axis=0),
            starts,
        )
        if finalizer:
            totals = finalizer(keys[order[starts]], totals)

        key_indices = np.empty(len(keys), np.int64)
        key_indices[order] = np.cumsum(is_new_key) - 1
        replies = totals.take(key_indices, axis=0)
        # The lowest bit of the first column flags exactly one block as the key's owner.
        replies[:, 0] <<= 1
        replies[np.minimum.reduceat(order, starts), 0] |= 1
        subtotals = [totals.sum(axis=0).tolist(), *[None] * (len(shard) - 1)]
        counts = encode_varints(replies, byte_offsets // keys.itemsize)
        return pa.table(
            {
                "block": shard["block"],
                "shard": shard["shard"],
                "counts": counts,
                "subtotals": subtotals,
            }
        )

    return (
        repartition_by_index(requests, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(sum_shard, REPLY_SCHEMA)
    )


def read_replies(replies: pa.Table, num_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns of totals for a block's keys, and an ownership mask. Every key has exactly one owner."""
    totals = (
        decode_varints(replies.sort_by("shard")["counts"])
        .reshape(num_keys, -1)
        .T.copy()
    )
    is_owner = (totals[0] & 1).astype(bool)
    totals[0] >>= 1
    return totals, is_owner


def compute_grand_totals(replies: DataFrame, num_columns: int) -> list[int]:
    """Sum each column of totals over all distinct keys."""
    sums = replies.agg(
        *[F.sum(F.col("subtotals")[i]) for i in range(num_columns)]
    ).first()
    return [total or 0 for total in sums]


def encode_varints(counts: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints (seven bits per byte, lowest first), one binary value per row range."""
    values = counts.ravel()
    widths = np.ones(len(values), np.int64)
    multibyte = np.flatnonzero(values > 127)
    widths[multibyte] += np.searchsorted(
        128 ** np.arange(1, 9), values[multibyte], "right"
    )
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[:-1]] = values & 127
    for byte_index in range(1, widths.max(initial=1)):
        multibyte = multibyte[widths[multibyte] > byte_index]
        data[byte_offsets[multibyte] + byte_index] = (
            values[multibyte] >> 7 * byte_index & 127 | 128
        )
    return _to_binary_array(data, byte_offsets[row_offsets * counts.shape[1]])


def decode_varints(encoded: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Decode :func:`encode_varints` output to a flat array. A byte with its top bit set continues the prior value."""
    data, _ = _flatten_binary_column(encoded)
    starts = np.flatnonzero(data < 128)
    continuations = np.flatnonzero(data > 127)
    values = data[starts].astype(np.int64)
    indices = continuations - np.arange(len(continuations)) - 1
    np.add.at(
        values,
        indices,
        (data[continuations] & 127).astype(np.int64)
        << 7 * (continuations - starts[indices]),
    )
    return values


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _flatten_binary_column(
    column: pa.ChunkedArray | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their byte offsets."""
    _, offsets_buffer, data = pa.concat_arrays(
        pa.chunked_array(column).cast(pa.large_binary()).chunks
    ).buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64, len(column) + 1)
    return np.frombuffer(data, np.uint8, byte_offsets[-1]), byte_offsets
