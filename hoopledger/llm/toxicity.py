"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

Unlabelled text is a mixture of toxic and clean text with a known toxic fraction, the class *prior*. The risk on clean
text can therefore be estimated without clean examples, as the risk on unlabelled text minus the prior times the risk
on toxic examples. Overfitting makes this estimate negative, in which case training uses gradient ascent to correct it.

Terms are words and word prefixes. A text's score is the maximum over its passages, so toxic content is not diluted
in a long document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.llm.arrays import unique_per_segment, expand_ranges, get_segment_ids
from hoopledger.llm.documents import get_texts_by_id
from hoopledger.llm.staging import prompt_shuffle_cleanup
from hoopledger.llm.words import (
    LETTERS_AND_DIGITS,
    hash_words,
    split_batches,
    tokenize,
    encode_utf8,
)
from hoopledger.scratch import scratch_scope, write_scratch_table

PASSAGE_WORDS = 128
STEM_BYTES = 6

# Feature selection threshold. Evidence is the log-likelihood ratio (natural log) of a term's document counts under
# two hypotheses: the term occurs only in toxic texts, or it is independent of toxicity.
_MIN_EVIDENCE = 5.0
# Each example is scanned in full, but only the passages with the most evidence are kept, to bound its size.
_PASSAGES_PER_EXAMPLE = 4
_COUNT_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Terms are counted in all documents, but weights are fitted on at most ``max_examples``
    toxic and as many unlabelled ones, sampled by seeded hash. ``dropout`` prevents reliance on one term per example.
    """

    max_examples: int = 40_000
    max_terms: int = 8_192
    steps: int = 200
    learning_rate: float = 0.1
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class PassageTermMatrix:
    """Sparse passage-term matrix in COO format. ``texts`` holds each passage's text index, in ascending order."""

    terms: np.ndarray
    passages: np.ndarray
    texts: np.ndarray
    text_count: int

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.passages, entry_values, len(self.texts))

    def worst(self, passage_sums: np.ndarray) -> np.ndarray:
        """Return the maximum passage sum for each text, or 0 if the text has no matching terms."""
        max_sums = np.zeros(self.text_count)
        np.maximum.at(max_sums, self.texts, passage_sums)
        return max_sums


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes, their non-negative weights, and a bias: the log-odds for a text with no matching terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, where 0.5 or more means toxic. Null and empty texts get the model's minimum."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            matrices = (
                self.passages(chunk["text"])
                for chunk in split_batches([pa.record_batch({"text": texts})])
            )
            max_sums = [
                matrix.worst(matrix.sums(self.weights[matrix.terms]))
                for matrix in matrices
            ]
            return pa.array(_sigmoid(np.concatenate([[], *max_sums]) + self.bias))

        return toxicity(text)

    def passages(self, texts: pa.Array) -> PassageTermMatrix:
        """Build the passage-term matrix for ``texts``, omitting passages with none of the model's terms."""
        hashes, bounds = _hash_terms(texts)
        term_ids = pd.Index(self.terms).get_indexer(hashes)
        hits = np.flatnonzero(term_ids >= 0)
        text_start = bounds[np.searchsorted(bounds, hits, "right") - 1]
        passage_start = hits - (hits - text_start) % (2 * PASSAGE_WORDS)
        passage_start, terms = np.divmod(
            np.unique(passage_start * len(self.terms) + term_ids[hits]), len(self.terms)
        )
        starts, passages = np.unique(passage_start, return_inverse=True)
        return PassageTermMatrix(
            terms, passages, np.searchsorted(bounds, starts, "right") - 1, len(texts)
        )


def fit_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs``, given the toxic fraction ``prior`` and known toxic ``doc_id`` values in ``positives``.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. If there are no
    positive documents or the prior is 0, the model scores every text as 0.
    """
    with scratch_scope(docs.sparkSession), prompt_shuffle_cleanup(docs.sparkSession):
        texts = get_texts_by_id(docs)
        toxic_ids = _sample_ids(
            texts.join(positives.select("doc_id"), "doc_id", "semi"), "toxic", training
        )
        unlabelled_ids = _sample_ids(texts, "unlabelled", training)
        toxic_count = toxic_ids.count()
        if not toxic_count or not prior:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -math.inf)

        flagged_texts = texts.join(F.broadcast(toxic_ids), "doc_id", "left").join(
            F.broadcast(unlabelled_ids), "doc_id", "left"
        )
        flagged_texts = flagged_texts.fillna(False)
        evidence_model = _select_terms(
            flagged_texts, toxic_count / texts.count(), prior, training.max_terms
        )
        schema = (
            "doc_id long, toxic boolean, unlabelled boolean, passages array<array<int>>"
        )
        examples_df = flagged_texts.filter("toxic OR unlabelled").mapInArrow(
            partial(_build_examples, by_evidence=evidence_model), schema
        )
        examples = examples_df.toArrow().sort_by("doc_id")

    is_toxic = examples["toxic"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()
    matrix = _passages_from_lists(examples["passages"].combine_chunks())
    weights, bias = minimise_risk(
        matrix, len(evidence_model.terms), is_toxic, is_unlabelled, prior, training
    )
    return replace(evidence_model, weights=weights, bias=bias)


def minimise_risk(
    examples: PassageTermMatrix,
    term_count: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with sigmoid loss using Adam, and return the weights and bias."""
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = is_unlabelled / is_unlabelled.sum() - toxic_weights
    parameters = np.append(np.zeros(term_count), math.log(prior / max(1 - prior, 1e-9)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(training.seed)
    for step in range(1, training.steps + 1):
        dropout_mask = (rng.random(len(examples.terms)) >= training.dropout) / (
            1 - training.dropout
        )
        passage_sums = examples.sums(parameters[examples.terms] * dropout_mask)
        max_sums = examples.worst(passage_sums)
        scores = _sigmoid(max_sums + parameters[-1])

        clean_risk = clean_weights @ scores
        text_grad = (
            (clean_weights - toxic_weights if clean_risk >= 0 else -clean_weights)
            * scores
            * (1 - scores)
        )
        is_max = passage_sums == max_sums[examples.texts]
        passage_grad = (
            text_grad[examples.texts]
            * is_max
            / np.bincount(examples.texts, is_max)[examples.texts]
        )
        term_grad = np.bincount(
            examples.terms, passage_grad[examples.passages] * dropout_mask, term_count
        )
        gradient = np.append(term_grad, text_grad.sum())

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters -= training.learning_rate * direction
        parameters[:-1].clip(min=0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_ids(df: DataFrame, flag_col: str, training: TrainingConfig) -> DataFrame:
    shuffled_ids = df.select("doc_id").orderBy(
        F.xxhash64(F.lit(training.seed), F.lit(flag_col), "doc_id"), "doc_id"
    )
    return write_scratch_table(
        shuffled_ids.limit(training.max_examples).withColumn(flag_col, F.lit(True))
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved word and stem hashes, and the offsets of each text. A short word is its own stem."""
    words = tokenize(encode_utf8(pc.utf8_lower(texts)), LETTERS_AND_DIGITS)
    stem_hashes = words.hashes.copy()
    long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stem_hashes[long_words] = ~hash_words(
        words.data, words.starts[long_words], words.starts[long_words] + STEM_BYTES
    )
    return np.column_stack([words.hashes, stem_hashes]).ravel(), 2 * words.bounds


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        all_hashes, toxic_hashes = [], []
        for chunk in split_batches([batch]):
            hashes, bounds = unique_per_segment(*_hash_terms(chunk["text"]))
            all_hashes.append(hashes)
            toxic_hashes.append(
                hashes[
                    np.repeat(
                        chunk["toxic"].to_numpy(zero_copy_only=False), np.diff(bounds)
                    )
                ]
            )
        terms, doc_counts = np.unique(np.concatenate(all_hashes), return_counts=True)
        toxic_counts = np.bincount(
            np.searchsorted(terms, np.sort(np.concatenate(toxic_hashes))),
            minlength=len(terms),
        )
        yield pa.record_batch(
            {
                "term": terms.view(np.int64),
                "confirmed": toxic_counts,
                "others": doc_counts - toxic_counts,
            }
        )


def _select_terms(
    flagged_texts: DataFrame, confirmed_fraction: float, prior: float, max_terms: int
) -> ToxicityModel:
    """Select the top terms by log-likelihood ratio, and return a model that uses those ratios as weights."""
    rate_if_toxic = min(confirmed_fraction / prior, 0.99)
    baseline_rate = min(confirmed_fraction, rate_if_toxic)
    confirmed_llr = math.log(rate_if_toxic / baseline_rate)
    other_llr = math.log((1 - rate_if_toxic) / (1 - baseline_rate))
    top_terms = (
        flagged_texts.mapInArrow(_count_terms, "term long, confirmed long, others long")
        .groupBy("term")
        .agg(
            (F.sum("confirmed") * confirmed_llr + F.sum("others") * other_llr).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return ToxicityModel(
        top_terms["term"].to_numpy().view(np.uint64),
        top_terms["evidence"].to_numpy(),
        0.0,
    )


def _build_examples(
    batches: Iterator[pa.RecordBatch], by_evidence: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matrix = by_evidence.passages(batch["text"])
        ranked_indices = np.lexsort(
            (-matrix.sums(by_evidence.weights[matrix.terms]), matrix.texts)
        )
        top_indices = ranked_indices[
            expand_ranges(0, np.bincount(matrix.texts)) < _PASSAGES_PER_EXAMPLE
        ]
        passages = _to_list_array(
            pa.array(matrix.terms, pa.int32()), matrix.passages, len(matrix.texts)
        )
        passages_by_text = _to_list_array(
            passages.take(top_indices), matrix.texts[top_indices], len(batch)
        )
        yield batch.drop_columns("text").append_column("passages", passages_by_text)


def _to_list_array(
    values: pa.Array, segment_ids: np.ndarray, segment_count: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(segment_count + 1)).astype(np.int32),
        values,
    )


def _passages_from_lists(passages_by_text: pa.ListArray) -> PassageTermMatrix:
    passages = passages_by_text.flatten()
    segment_ids = [
        get_segment_ids(lists.value_lengths().to_numpy())
        for lists in (passages, passages_by_text)
    ]
    return PassageTermMatrix(
        passages.flatten().to_numpy(), *segment_ids, len(passages_by_text)
    )
