"""Test block-max search against a brute-force reference."""

from __future__ import annotations

import math
import random
from operator import mul

import numpy as np
from pyspark.sql import functions as F

from hoopledger.llm import jobs
from hoopledger.llm.block_search import BlockIndex, SearchLayout, quantize, top_k_search
from hoopledger.sources.frames import create_local_df
from tests.llm.support import assert_matches_reference_sql, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(corpus, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        yield from [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]


def test_handles_ties_negatives_and_ragged_vectors_across_shards_and_batches(spark):
    rng = random.Random(5)
    rows = [
        (n, [2, -1] if n % 3 else [rng.randint(-3, 3) for _ in range(n % 5)])
        for n in range(-20, 280)
    ]
    result_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[::7]),
        5,
        layout=SearchLayout(4, 70, 15),
    )
    assert_same_rows(collect_rows(result_df), brute_force_top_k(rows, rows[::7], 5))


def test_skips_invalid_vectors_and_keeps_large_scores_exact(spark):
    valid_rows = [(1, [2**31 - 1, 1]), (2, [2**31 - 1, 2]), (3, [-(2**31), 0])]
    skipped_rows = [
        (4, None),
        (5, [1, None]),
        (6, [2**40, 0]),
        (None, [1, 1]),
        (1, [0, 0]),
        valid_rows[1],
    ]
    vectors_df = make_vectors_df(spark, valid_rows + skipped_rows)
    result_df = top_k_search(vectors_df, vectors_df, 5, layout=SearchLayout(2, 1, 1))
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    df = create_local_df(
        spark,
        [([0.5, -0.001, None, math.nan, -math.inf, 1e30],)],
        "embedding array<float>",
    )
    assert df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_prunes_blocks_that_cannot_reach_kth_score():
    rng = np.random.default_rng(6)
    vectors = np.repeat(100 * np.eye(50, dtype=np.int64), 32, axis=0) + rng.integers(
        0, 3, (1600, 50)
    )
    scores, _, blocks_scored = BlockIndex.build(np.arange(1600), vectors, 16).search(
        vectors[::40], 5, None
    )
    assert (scores == -np.sort(-vectors[::40] @ vectors.T)[:, :5]).all()
    assert blocks_scored <= 2 * 40


def test_prunes_blocks_when_similar_vectors_have_non_contiguous_ids():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-50, 51, (40, 64))[rng.integers(0, 40, 8000)] + rng.integers(
        -5, 6, (8000, 64)
    )
    scores, ids, blocks_scored = BlockIndex.build(np.arange(8000), vectors, 16).search(
        vectors[::100], 5, None
    )
    dot_products = vectors[::100] @ vectors.T
    assert (ids == np.argsort(-dot_products, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(dot_products, ids, 1)).all()
    assert blocks_scored <= 0.15 * 80 * 500


def test_breaks_ties_by_id_for_identical_and_empty_vectors(spark):
    for vector in ([], [3, -4]):
        rows = [(n, vector) for n in range(60)]
        result_df = top_k_search(
            make_vectors_df(spark, rows),
            make_vectors_df(spark, rows[::9]),
            5,
            layout=SearchLayout(4, 40, 5),
        )
        assert_same_rows(collect_rows(result_df), brute_force_top_k(rows, rows[::9], 5))


def test_matches_reference_sql_on_sample_embeddings(spark, small_dir):
    assert_matches_reference_sql(
        jobs.nearest_embeddings(spark, small_dir), "nearest_embeddings", small_dir
    )
