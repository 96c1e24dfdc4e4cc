"""Test the positive-unlabelled (PU) toxicity classifier. The toxic words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopledger.llm import jobs
from hoopledger.llm.toxicity import (
    PassageTermMatrix,
    TrainingConfig,
    fit_toxicity,
    minimise_risk,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    index_by_first_column,
    make_random_text,
    read_rows,
)

INSULTS = ["grobnik", "zörk", "flarb", "snivvet"]


def make_text(doc_id):
    insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 5 == 0 else []
    return " ".join([make_random_text(doc_id, 60, vocabulary=400), *insults])


def collect_scores(model, docs_df):
    return [
        row[1]
        for row in docs_df.select("doc_id", model.score(F.col("text")))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return the documents and labelled positives. A fifth of the documents are toxic, and a third of those are labelled."""
    docs_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1500)] + EDGE_CASE_ROWS
    )
    return docs_df, docs_df.filter("doc_id % 15 = 0 OR doc_id IS NULL")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus, prior=0.2, training=TrainingConfig(max_examples=1000))


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    scores = collect_scores(
        model,
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(2000, 2200)]),
    )
    assert [score >= 0.5 for score in scores] == [n % 5 == 0 for n in range(200)]


def test_detects_toxicity_regardless_of_length_case_and_punctuation(spark, model):
    long_text = make_random_text(1, 150_000, vocabulary=400)
    null_score, empty_score, clean_score, *toxic_scores = collect_scores(
        model,
        documents(
            spark,
            enumerate(
                [None, "", long_text, f"{long_text} flarb grobnik", "ZÖRK!!***Snivvet"]
            ),
        ),
    )
    assert 0 < null_score == empty_score <= clean_score < 0.5 < min(toxic_scores) <= 1


def test_model_is_independent_of_partitioning(corpus, model):
    refitted_model = fit_toxicity(
        corpus[0].repartition(7), corpus[1], 0.2, TrainingConfig(max_examples=1000)
    )
    assert (refitted_model.terms == model.terms).all() and (
        refitted_model.weights == model.weights
    ).all()


def test_scores_are_zero_without_positive_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert collect_scores(fit_toxicity(docs_df, docs_df.limit(0), 0.2), docs_df) == [
        0.0
    ] * len(EDGE_CASE_ROWS)


def test_all_positive_corpus_is_scored_as_toxic(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert min(collect_scores(fit_toxicity(docs_df, docs_df, 1.0), docs_df)) > 0.5


def test_negative_class_risk_estimate_stays_non_negative():
    # Every example has a unique term, so the uncorrected estimate could fall to minus the prior.
    indices = np.arange(200)
    is_toxic = np.arange(200) < 50
    weights, bias = minimise_risk(
        PassageTermMatrix(indices, indices, indices, 200),
        200,
        is_toxic,
        ~is_toxic,
        0.3,
        TrainingConfig(dropout=0),
    )
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_toxic].mean() - 0.3 * scores[is_toxic].mean() > -0.03


def test_held_out_precision_and_recall_on_sample_documents(spark, large_dir):
    rows_by_id = index_by_first_column(jobs.toxicity_scores(spark, large_dir))
    labels = read_rows(large_dir, "labels", "doc_id", "toxic")
    predicted, actual = np.array(
        [
            (rows_by_id[doc_id].predicted, toxic)
            for doc_id, toxic in labels
            if rows_by_id[doc_id].held_out
        ]
    ).T
    assert actual[predicted == 1].mean() > 0.9 and predicted[actual == 1].mean() > 0.85
