"""Test sketch estimates against exact Jaccard similarity, and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from hoopledger.llm import hyperminhash, jobs, near_duplicates
from hoopledger.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from hoopledger.llm.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    texts_by_id,
    documents,
    make_random_text,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(filter(shingles.get, shingles), 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def sketches(*texts):
    shingle_sets = ShingleSets.of([text.encode() for text in texts], 1)
    return hyperminhash.build_sketches(shingle_sets), shingle_sets.sizes


@pytest.mark.parametrize("size", [9, 450, 45_000])
def test_jaccard_estimates_are_accurate_across_set_sizes(size):
    registers, sizes = sketches(
        *[
            make_number_text(shift, shift + size)
            for shift in (0, size // 9, size // 3, size)
        ]
    )
    estimates, _ = hyperminhash.estimate_jaccard(registers[0], size, registers, sizes)
    assert estimates == pytest.approx([1, 0.8, 0.5, 0], abs=0.1)


def test_disjoint_sets_collide_at_expected_rate():
    registers, sizes = sketches(
        *[make_number_text(start, start + 1000) for start in range(0, 200_000, 1000)]
    )
    is_filled = registers < 2**15
    collisions = [
        ((registers[a] == registers[b]) & is_filled[a]).sum()
        for a, b in combinations(range(200), 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(1000, sizes[:1])[0], rel=0.15
    )


@pytest.mark.parametrize("width", [2, 5])
def test_handles_thresholds_transitive_matches_and_edge_cases(spark, width):
    long_text = make_random_text(1, 100_000)
    texts = [
        long_text,
        apply_random_edits(long_text, 1, 500),
        "one",
        "ONE\n",
        "É",
        "é",
        "a b " * 50,
        "b a " * 9,
    ]
    texts += [make_number_text(1000, 1000 + width - 1 + size) for size in (100, 80, 63)]
    texts += [make_number_text(start, start + 100) for start in range(200, 0, -10)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=width)
    )
    assert_same_rows(collect_rows(result_df), brute_force_near_duplicates(rows, width))


def test_group_spanning_many_cells_stays_connected(spark):
    original = make_random_text(2, 120)
    distant_variants = [apply_random_edits(original, seed, 9) for seed in range(60)]
    texts = (
        [original] * 50
        + [apply_random_edits(original, seed, seed % 9) for seed in range(100, 250)]
        + distant_variants
    )
    texts += [
        apply_random_edits(text, seed, 6)
        for seed, text in enumerate(distant_variants, 300)
    ]
    rows = list(enumerate(random.Random(7).sample(texts, len(texts))))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=2), cell_bytes=400_000
    )
    assert_same_rows(collect_rows(result_df), brute_force_near_duplicates(rows, 2))


def test_links_pairs_in_different_cells(spark):
    originals = [make_random_text(seed, 100) for seed in range(20)]
    rows = list(
        enumerate(originals + [apply_random_edits(text, 0, 1) for text in originals])
    )
    assert_same_rows(
        collect_rows(find_near_duplicates(documents(spark, rows), cell_bytes=20_000)),
        brute_force_near_duplicates(rows, 5),
    )


def test_pages_sharing_only_a_template_are_not_compared_across_cells(
    spark, monkeypatch
):
    def spy_across_cells(linker, members_df):
        compared_ids.update(row.doc_id for row in members_df.collect())
        return original_across_cells(linker, members_df)

    original_across_cells = near_duplicates._CanopyLinker._across_cells
    compared_ids = set()
    monkeypatch.setattr(
        near_duplicates._CanopyLinker, "_across_cells", spy_across_cells
    )
    pages = [
        f"{make_random_text(0, 100)} {make_random_text(seed, 16)}"
        for seed in range(1, 200)
    ]
    rows = list(enumerate([*pages, pages[7] + " again"]))
    assert_same_rows(
        collect_rows(find_near_duplicates(documents(spark, rows), cell_bytes=400_000)),
        brute_force_near_duplicates(rows, 5),
    )
    assert compared_ids == {7, 199}


def test_matches_reference_sql_on_sample_documents(spark, medium_dir):
    assert_matches_reference_sql(
        jobs.near_duplicate_groups(spark, medium_dir),
        "near_duplicate_groups",
        medium_dir,
    )
