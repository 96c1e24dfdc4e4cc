"""Test the Pitman-Yor sampler against exact posteriors and the scores against their definitions."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopledger.llm import jobs
from hoopledger.llm.arrays import scramble
from hoopledger.llm.language_model import PitmanYorModel, score_texts
from hoopledger.llm.seating import TABULATED_CUSTOMERS, Restaurant, gamma
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    index_by_first_column,
    make_random_text,
    read_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

SHORT_CHAIN = PitmanYorModel(burn_in=1, samples=2)


def keys(count, draw_index=0):
    return scramble(
        np.arange(draw_index * count, (draw_index + 1) * count, dtype=np.uint64)
    )


def table_count_distribution(num_customers, discount, new_table_odds):
    """Return the exact table count distribution for a single dish in a Chinese restaurant process."""
    pmf = np.zeros(num_customers + 1)
    table_counts = np.arange(num_customers + 1)
    pmf[1] = 1
    for num_seated in range(1, num_customers):
        pmf = pmf * (num_seated - discount * table_counts) + np.roll(
            pmf * new_table_odds(table_counts), 1
        )
        pmf /= pmf.sum()
    return pmf


def train_and_score(spark, rows, model=SHORT_CHAIN, **options):
    """Train on the documents with non-negative ids, then score all documents."""
    return score_texts(
        documents(spark, rows).withColumn("training", F.col("doc_id") >= 0),
        model,
        **options,
    )


def assert_unigram_columns(rows_by_id, texts, is_training):
    tokens_by_id = {doc_id: [*words_of(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id in filter(is_training, tokens_by_id)
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    assert rows_by_id.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        assert rows_by_id[doc_id][2:6] == (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(base_score),
        )


@pytest.mark.parametrize("shape", [0.3, 4.0, 1e9])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = gamma(np.full(200_000, shape), keys(200_000))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.03)


def test_gibbs_sweeps_converge_to_exact_posterior():
    restaurant = Restaurant(0.6, 2.0)
    num_chains = 50_000
    parent_prob = 0.3
    table_counts = np.ones(num_chains, np.int64)
    for sweep in range(12):
        odds = (
            restaurant.draw_appetites(table_counts, keys(num_chains, 2 * sweep))
            * parent_prob
        )
        table_counts = restaurant.draw_tables(
            np.full(num_chains, 9), odds, keys(num_chains, 2 * sweep + 1)
        )
    exact_pmf = table_count_distribution(
        9, 0.6, lambda num_tables: (2.0 + 0.6 * num_tables) * parent_prob
    )
    assert np.bincount(table_counts, minlength=10) / num_chains == pytest.approx(
        exact_pmf, abs=0.01
    )


@pytest.mark.parametrize("customers", [33, TABULATED_CUSTOMERS + 1, 1000])
@pytest.mark.parametrize("odds", [1e-9, 0.2, 3, 30, 300])
def test_table_counts_approximate_exact_distribution_for_large_customer_counts(
    customers, odds
):
    samples = Restaurant(0.85, 1).draw_tables(
        np.full(50_000, customers), np.full(50_000, odds), keys(50_000)
    )
    pmf = table_count_distribution(customers, 0.85, lambda _: odds)
    table_counts = np.arange(customers + 1)
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=0.05)
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ (table_counts - pmf @ table_counts) ** 2), rel=0.25, abs=0.1
    )


def test_probabilities_match_hand_computed_values(spark):
    # No bigram or word repeats, so the seating is deterministic: three tables in the parent and a vocabulary of four.
    model = PitmanYorModel(
        Restaurant(0.5, 1), Restaurant(0.25, 2), burn_in=0, samples=1
    )
    rows_by_id = index_by_first_column(
        train_and_score(spark, [(0, "a b"), (-1, "B new"), (-2, None)], model)
    )
    p_unknown = (2 + 0.25 * 3) / 5 / 4
    p_known = 0.75 / 5 + p_unknown
    assert 10 ** rows_by_id[0].score == pytest.approx((0.25 + 0.75 * p_known) ** 3)
    assert 10 ** rows_by_id[-1].score == pytest.approx(
        0.75 * p_known * 0.75 * p_unknown * p_known
    )
    assert rows_by_id[-2].perplexity == pytest.approx(1 / (0.75 * p_known))


def test_averaged_probabilities_sum_to_one(spark):
    # With one known word "a" and the unknown word "x", texts of up to two words cover every transition.
    probes = ["", "a", "x", "a a", "a x", "x a", "x x"]
    rows = [
        *enumerate("a " * (n % 7) for n in range(40)),
        *enumerate(probes, -len(probes)),
    ]
    rows_by_id = index_by_first_column(train_and_score(spark, rows))
    p_empty, *other_probs = [
        10 ** rows_by_id[doc_id].score for doc_id in range(-len(probes), 0)
    ]
    one_word_probs = np.array(other_probs[:2])
    two_word_probs = np.reshape(other_probs[2:], (2, 2))
    p_non_empty = one_word_probs @ np.linalg.inv(
        np.eye(2) - two_word_probs / one_word_probs[:, None]
    ).sum(axis=1)
    assert p_empty + p_non_empty == pytest.approx(1)


def test_scores_are_independent_of_block_count_with_edge_cases_and_skew(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 40, vocabulary=30) + " hot pair" * 20)
        for doc_id in range(100)
    ]
    rows += [*EDGE_CASE_ROWS, (200, make_random_text(0, 100_000))]
    baseline = index_by_first_column(train_and_score(spark, rows))
    assert_unigram_columns(baseline, texts_by_id(rows), lambda doc_id: doc_id >= 0)
    assert_same_rows(
        collect_rows(train_and_score(spark, rows[::-1], block_bytes=50_000)),
        baseline.values(),
    )


def test_ordered_unseen_text_has_lower_perplexity_than_shuffled_text(spark):
    def make_sequence(start):
        return [str(n % 50) for n in range(start, start + 30)]

    rows = [(start, " ".join(make_sequence(start))) for start in range(-1, 40)]
    rows_by_id = index_by_first_column(
        train_and_score(
            spark,
            [*rows, (-2, " ".join(random.Random(8).sample(make_sequence(-1), 30)))],
        )
    )
    assert rows_by_id[-1].base_score == pytest.approx(rows_by_id[-2].base_score)
    assert rows_by_id[-1].perplexity < 3 and rows_by_id[-2].perplexity > 50


def test_scores_are_zero_without_training_data(spark):
    assert {
        (row.n_known, row.base_score, row.score)
        for row in train_and_score(spark, EDGE_CASE_ROWS).collect()
    } == {(0, 0, 0)}


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark, medium_dir):
    rows_by_id = index_by_first_column(jobs.language_model_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 1)
        for doc_id, row in rows_by_id.items()
    )
    texts = texts_by_id(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert_unigram_columns(
        rows_by_id, texts, lambda doc_id: not rows_by_id[doc_id].held_out
    )
    assert (
        np.mean(
            [row.score > row.base_score for row in rows_by_id.values() if row.held_out]
        )
        > 0.9
    )
