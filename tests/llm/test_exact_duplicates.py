"""Test block-based exact deduplication against grouping by the full text."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from hoopledger.llm import jobs
from hoopledger.llm.exact_duplicates import find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    texts_by_id,
    documents,
    lowercase_ascii,
    make_random_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[lowercase_ascii(text)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_distinct_block_sequences_form_distinct_groups(spark):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("aAb", repeat=length)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        collect_rows(find_exact_duplicates(documents(spark, rows), block_chars=1)),
        reference_exact_duplicates(rows),
    )


def test_handles_edge_cases_long_texts_and_skewed_groups(spark):
    long_text = make_random_text(1, 40_000)
    common_text = make_random_text(2, 400)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text[:-1] + "#",
        "É😀\n",
        "é😀\n",
        "É😀",
        "\n",
        "K",
        "\u212a",
        "k",
    ]
    rows = [
        *enumerate(texts + [common_text] * 600 + [common_text + "!"]),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert_same_rows(collect_rows(result_df), reference_exact_duplicates(rows))


def test_matches_reference_sql_on_sample_documents(spark, small_dir):
    assert_matches_reference_sql(
        jobs.exact_duplicate_groups(spark, small_dir),
        "exact_duplicate_groups",
        small_dir,
    )
