"""Test source mixing: capped targets, min-cost flow against brute force, and document sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from hoopledger.llm import jobs
from hoopledger.llm.mixing import mix_sources, cycle_weights
from hoopledger.llm.quota_flow import compute_capped_targets, solve_min_cost_flow
from hoopledger.sources.frames import create_local_df
from tests.llm.support import (
    index_by_first_column,
    read_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def make_doc_sizes_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, sources array<string>, size long")
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = compute_capped_targets(
        {"a": 2, "b": 20, "c": 78, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 100, 3
    )
    assert targets == {"a": 6, "b": 60, "c": 34, "d": 0}


@pytest.mark.parametrize("seed", range(20))
def test_solver_finds_maximum_flow_with_minimum_repetition(seed):
    rng = random.Random(seed)
    pools = dict.fromkeys(
        rng.sample([("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3), 2
    )
    quotas = {source: rng.randrange(6) for source in "abc"}

    def score_flow(flow):
        source_totals = sum(map(Counter, flow), Counter())
        pool_totals = [sum(allocation.values()) for allocation in flow]
        feasible = max(pool_totals) <= 4 and all(
            source_totals[source] <= quota for source, quota in quotas.items()
        )
        return feasible, sum(pool_totals), -sum(amount**2 for amount in pool_totals)

    splits = [
        [dict(zip(pool, n)) for n in product(range(5), repeat=len(pool)) if sum(n) <= 4]
        for pool in pools
    ]
    assert score_flow(solve_min_cost_flow(pools, quotas, max_passes=2).values()) == max(
        map(score_flow, product(*splits))
    )


def test_assigns_shared_documents_to_source_that_needs_upsampling(spark):
    source_lists = [["web"]] * 8 + [["web", "books", "web"], ["books"]]
    rows = [(doc_id, source_lists[doc_id % 10], 10) for doc_id in range(1000)]
    mix = mix_sources(make_doc_sizes_df(spark, rows), {"web": 7, "books": 3})
    mixed_rows = mix.documents.collect()
    assert Counter(
        (tuple(row.sources), source) for row in mixed_rows for source in row.counted_for
    ) == {
        (("web",), "web"): 700,
        (("books", "web"), "books"): 150,
        (("books",), "books"): 150,
    }
    assert {row.copies for row in mixed_rows if "books" in row.sources} == {1, 2}
    repartitioned_mix = mix_sources(
        make_doc_sizes_df(spark, rows[::-1]).repartition(5), {"web": 7, "books": 3}
    )
    assert_same_rows(collect_rows(repartitioned_mix.documents), mixed_rows)
    assert sorted(
        mix_sources(
            make_doc_sizes_df(spark, rows), {"web": 7, "books": 3}, seed=1
        ).documents.collect()
    ) != sorted(mixed_rows)


def test_short_documents_fill_quota_when_long_document_does_not_fit(spark):
    targets = {"a": 280_000, "b": 450_000, "c": 950_000}
    rows = [(n, ["abc"[n % 3]], 1_000_000 if n < 3 else 100) for n in range(3 * 3001)]
    mix = mix_sources(
        make_doc_sizes_df(spark, rows), targets, share=sum(targets.values()) / 3_900_000
    )
    assert Counter(
        (*row.sources, row.copies) for row in mix.documents.collect() if row.copies
    ) == {
        ("a", 1): 2800,
        ("b", 1): 1500,
        ("b", 2): 1500,
        ("c", 3): 3000,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, ["é"], 1),
        (2, [None], 14),
        (2, [None], 3),
        (3, ["Z"], 1),
        (4, ["Z"], None),
        (5, None, 4),
    ]
    mix = mix_sources(
        make_doc_sizes_df(spark, [*rows, (None, ["Z"], 9)]), cycle_weights(5, 2, 1)
    )
    assert collect_rows(mix.sources) == [
        ("Z", 1, 3.0, 3),
        ("é", 1, 3.0, 3),
        (None, 14, 14.0, 14),
    ]
    assert {
        doc_id: row.copies
        for doc_id, row in index_by_first_column(mix.documents).items()
    } == {1: 3, 2: 1, 3: 3, 4: 0, 5: 0}


def test_each_source_is_close_to_target_on_sample_documents(spark, medium_dir):
    rows_by_id = index_by_first_column(jobs.source_mix(spark, medium_dir))
    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for doc_id, source, text in read_rows(
        medium_dir, "documents", "doc_id", "source", "text"
    ):
        row = rows_by_id[doc_id]
        assert row.size == len(words_of(text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
            3 * row.size,
        )
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
        targets[source] = row.target
    assert all(
        row.source_size == source_sizes[row.source] for row in rows_by_id.values()
    )
    assert sum(targets.values()) == pytest.approx(source_sizes.total())
    assert [
        targets[source] / targets["src10"] for source in sorted(targets)[:4]
    ] == pytest.approx([5, 2, 1, 5])
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
