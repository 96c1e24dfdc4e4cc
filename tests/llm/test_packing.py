"""Test that bin packing is lossless, satisfies its constraints, and always picks the best-fit eligible bin."""

from __future__ import annotations

import random
from collections import defaultdict

from hoopledger.llm import jobs
from hoopledger.llm.packing import (
    PackingConstraints,
    Piece,
    pack_best_fit,
    pack_documents,
)
from hoopledger.sources.frames import create_local_df
from tests.llm.support import read_rows, with_clashing_columns, words_of
from tests.support import assert_same_rows, collect_rows


def make_doc_sizes_df(spark, rows):
    return with_clashing_columns(
        create_local_df(
            spark, rows, "doc_id long, source string, cluster string, size long"
        )
    )


def validate_bins(pieces, constraints):
    bins = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.length), key=lambda piece: piece.bin_offset
    ):
        assert (
            piece.bin_offset
            == sum(other.length for other in bins[piece.bin_id])
            <= constraints.capacity - piece.length
        )
        for other in bins[piece.bin_id]:
            assert piece.cluster is None or piece.cluster != other.cluster
            assert {piece.source, other.source} not in map(set, constraints.kept_apart)
        bins[piece.bin_id].append(piece)
        assert (
            len({other.source for other in bins[piece.bin_id]})
            <= constraints.max_sources
        )
    return bins


def test_best_fit_matches_linear_scan_of_bins():
    rng = random.Random(3)
    constraints = PackingConstraints(capacity=50, max_sources=2)
    bins = []
    pieces = [
        Piece(rng.randint(1, 50), 1 << rng.randrange(4), 0, 1 << rng.randrange(9))
        for _ in range(500)
    ]
    for piece, placement in zip(pieces, pack_best_fit(pieces, constraints)):
        candidates = [
            (-sum(other.length for other in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if sum(other.length for other in [*bin_pieces, piece]) <= 50
            and all(other.cluster != piece.cluster for other in bin_pieces)
            and len({other.source for other in [*bin_pieces, piece]}) <= 2
        ]
        negated_offset, bin_id = min(candidates)
        assert placement == (bin_id, -negated_offset)
        bins[bin_id : bin_id + 1] = [[*[*bins, []][bin_id], piece]]


def test_skips_conflicting_bins_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x", 8),
        (2, "b", "y", 7),
        (3, None, None, 6),
        (4, "c", "x", 2),
        (5, "a", "z", None),
    ]
    rows += [(None, "a", "w", 21), (6, "a", None, 0), (6, "a", None, 0)]
    result_df = pack_documents(
        make_doc_sizes_df(spark, rows),
        PackingConstraints(capacity=10, kept_apart=[("c", "b")]),
    )
    assert_same_rows(
        collect_rows(
            result_df.select(
                "doc_id", "copy", "start", "length", "bin_id", "bin_offset"
            )
        ),
        [
            *[(None, 0, 0, 10, 0, 0), (None, 0, 10, 10, 1, 0), (None, 0, 20, 1, 2, 8)],
            *[
                (1, 0, 0, 8, 2, 0),
                (2, 0, 0, 7, 3, 0),
                (3, 0, 0, 6, 4, 0),
                (4, 0, 0, 2, 4, 6),
            ],
            *[
                (5, 0, 0, 0, None, None),
                (6, 0, 0, 0, None, None),
                (6, 1, 0, 0, None, None),
            ],
        ],
    )


def test_handles_source_skew_cluster_skew_and_duplicates_across_shards(spark):
    rng = random.Random(4)
    constraints = PackingConstraints(
        capacity=100, max_sources=2, kept_apart=[("s1", "s1")]
    )
    rows = [
        (n, f"s{max(0, n % 9 - 3)}", "hot" if n % 3 else str(n), rng.randint(1, 130))
        for n in range(900)
    ]
    rows += rows[:50]
    pieces = pack_documents(
        make_doc_sizes_df(spark, rows), constraints, shard_pieces=200
    ).collect()
    validate_bins(pieces, constraints)
    assert len({(piece.doc_id, piece.copy, piece.start) for piece in pieces}) == len(
        pieces
    )
    assert sum(piece.length for piece in pieces) == sum(row[3] for row in rows)
    assert_same_rows(
        collect_rows(
            pack_documents(
                make_doc_sizes_df(spark, rows[::-1]).repartition(5),
                constraints,
                shard_pieces=200,
            )
        ),
        pieces,
    )


def test_heavily_duplicated_rows_get_unique_copy_numbers_and_bins(spark):
    pieces = pack_documents(
        make_doc_sizes_df(spark, [(1, "a", "x", 2000)] * 10_000)
    ).collect()
    assert sorted(piece.copy for piece in pieces) == list(range(10_000))
    assert len({piece.bin_id for piece in pieces}) == 10_000


def test_packing_efficiency_on_sample_documents(spark, medium_dir):
    pieces = jobs.packed_sequences(spark, medium_dir).collect()
    total_words = sum(
        len(words_of(text)) for (text,) in read_rows(medium_dir, "documents", "text")
    )
    assert sum(piece.length for piece in pieces) == total_words
    assert (
        total_words / (2048 * len(validate_bins(pieces, PackingConstraints()))) > 0.97
    )
