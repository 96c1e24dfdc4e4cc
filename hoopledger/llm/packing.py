"""Pack documents into training sequences by best-fit decreasing, keeping conflicting documents apart.

Only documents longer than a sequence are split (Ding et al., ICML 2024). The pieces are hash-partitioned into shards
of a fixed size, each a representative sample of the corpus, and every shard is packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.llm.staging import staged
from hoopledger.scratch import write_scratch_table

SHARD_PIECES = 8192

_PIECE_KEY = ("doc_id", "copy", "start", "source", "cluster")
_PIECE_ORDER = [("length", "descending"), *[(name, "ascending") for name in _PIECE_KEY]]


@dataclass(frozen=True)
class PackingConstraints:
    """Constraints on a sequence, in addition to the limit of one piece per duplicate cluster.

    ``kept_apart`` lists pairs of mutually exclusive sources; a source paired with itself appears at most once.
    """

    capacity: int = 2048
    max_sources: int = 4
    kept_apart: Collection[tuple[str | None, str | None]] = ()


class Piece(NamedTuple):
    """A piece's length, with bitmasks for its source, its conflicting sources and its cluster."""

    length: int
    source: int
    avoids: int
    cluster: int


@staged
def pack_documents(
    docs: DataFrame,
    rules: PackingConstraints = PackingConstraints(),
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``source``, duplicate ``cluster`` and ``size`` into sequences of ``rules.capacity``.

    Returns one row per piece: ``doc_id``, ``copy``, ``source``, ``cluster``, its ``start`` and ``length`` in the
    document, and its ``bin_id`` and ``bin_offset``. Sizes may count words or any tokenizer's tokens.

    Every row is packed, even if its id is null. Identical rows are intentional repeats from mixing, numbered by
    ``copy``. Null is treated as a regular source, and a null cluster never conflicts. A null or zero size produces
    one piece of length 0 with a null bin. Ties are broken by the smaller id, and by the earliest opened bin.
    """
    pieces = write_scratch_table(_split_into_pieces(docs, rules.capacity))
    non_empty = pieces.filter(F.col("length") > 0)
    num_shards = non_empty.count() // shard_pieces + 1
    empty = pieces.filter(F.col("length") == 0).withColumns(
        {"bin_id": F.lit(None).cast("long"), "bin_offset": F.lit(None).cast("long")}
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by(_PIECE_ORDER)
        bin_indices, offsets = zip(
            *pack_best_fit(_iter_pieces_with_bitmaps(shard, rules), rules)
        )
        bin_ids = [bin_index * num_shards + key[0].as_py() for bin_index in bin_indices]
        return shard.append_column("bin_id", pa.array(bin_ids)).append_column(
            "bin_offset", pa.array(offsets)
        )

    sharded = non_empty.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_KEY, "length"), F.lit(num_shards))
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, empty.schema)
        .unionByName(empty)
    )


def pack_best_fit(
    pieces: Iterable[Piece], rules: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin and offset, choosing the fullest bin it fits without conflict, or opening a new one."""
    open_bins: list[tuple[int, int, int, int]] = (
        []
    )  # Sorted (free space, bin index, source bitmask, cluster bitmask).
    num_bins = 0
    for piece in pieces:
        for i in range(bisect_left(open_bins, (piece.length,)), len(open_bins)):
            free_space, bin_index, sources, clusters = open_bins[i]
            conflict = clusters & piece.cluster or sources & piece.avoids
            if (
                not conflict
                and (sources | piece.source).bit_count() <= rules.max_sources
            ):
                del open_bins[i]
                break
        else:
            free_space = rules.capacity
            bin_index = num_bins
            sources = 0
            clusters = 0
            num_bins += 1
        yield bin_index, rules.capacity - free_space
        if free_space > piece.length:
            insort(
                open_bins,
                (
                    free_space - piece.length,
                    bin_index,
                    sources | piece.source,
                    clusters | piece.cluster,
                ),
            )


def _split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Split documents into pieces, numbering copies in batches to spread heavily repeated rows across tasks."""
    size = F.col("size")
    copy = F.col("copy")
    last_copy = F.col("count") - 1
    return (
        docs.groupBy(
            "doc_id",
            "source",
            "cluster",
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
        .count()
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(SHARD_PIECES)))
        )
        .hint("rebalance")
        .withColumn(
            "copy",
            F.explode(F.sequence(copy, F.least(copy + SHARD_PIECES - 1, last_copy))),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(capacity))
            ),
        )
        .withColumn("length", F.least(size - F.col("start"), F.lit(capacity)))
        .select("doc_id", "copy", "source", "cluster", "start", "length")
    )


def _iter_pieces_with_bitmaps(
    shard: pa.Table, rules: PackingConstraints
) -> Iterator[Piece]:
    lengths, sources, clusters = (
        shard[name].to_pylist() for name in ("length", "source", "cluster")
    )
    source_masks = _assign_bit_masks(sources)
    cluster_masks = _assign_bit_masks(clusters) | {None: 0}
    conflict_masks = dict.fromkeys(source_masks, 0)
    for source_a, source_b in rules.kept_apart:
        if source_a in source_masks and source_b in source_masks:
            conflict_masks[source_a] |= source_masks[source_b]
            conflict_masks[source_b] |= source_masks[source_a]
    for length, source, cluster in zip(lengths, sources, clusters):
        yield Piece(
            length, source_masks[source], conflict_masks[source], cluster_masks[cluster]
        )


def _assign_bit_masks(values: list) -> dict:
    return {value: 1 << i for i, value in enumerate(dict.fromkeys(values))}
