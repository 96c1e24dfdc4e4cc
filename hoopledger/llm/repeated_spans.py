"""Remove repeated passages by hashing sliding windows of sentences (based on Raffel et al., JMLR 2020).

A long passage may contain no complete sentence run, because it lacks punctuation or starts and ends mid-sentence.
Such passages fall back to a fixed-length word span, selected by winnowing (Schleimer, Wilkerson and Aiken,
SIGMOD 2003) so that every copy yields the same span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.llm.arrays import (
    cache_sized,
    expand_ranges,
    hash_segments,
    sum_segments,
)
from hoopledger.llm.documents import get_texts_by_id
from hoopledger.llm.staging import staged
from hoopledger.llm.words import TokenizedTexts, split_batches, tokenize, encode_utf8
from hoopledger.operators.joins import salted_join
from hoopledger.scratch import write_scratch_table

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_CLOSES_QUOTE = np.isin(np.arange(256), list(b"\"')]"))

_SPAN_SCHEMA = "doc_id long, span long, words int, first int, said_before boolean"
_RESULT_SCHEMA = "doc_id long, text string, removed_sentences long, removed_words long"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which spans are checked for duplicates.

    A run needs at least ``sentences`` sentences and ``min_words`` words, so that common phrases are not removed.
    A run with fewer sentences also qualifies if it has ``long_words`` words. If ``passage_words`` consecutive words
    contain no run, a fallback span of ``long_words`` words is used, so no verbatim repeat of such a passage is missed.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.passage_words < self.long_words:
            raise ValueError("passage_words must be at least long_words.")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove spans that already occur in a document with a smaller ``doc_id``, or earlier in the same text.

    Returns ``doc_id``, the remaining ``text``, ``removed_sentences`` and ``removed_words`` for every document, even
    if all its text is removed. A sentence ends at a newline or at a word ending in ``.``, ``!`` or ``?``.
    Spans are compared by length and 64-bit hash, ignoring whitespace and ASCII case. A repeated fallback span
    removes only its own words from a sentence, and ``removed_sentences`` counts only fully removed sentences.

    Texts without repeats are returned unchanged, and null texts become empty strings. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    texts = get_texts_by_id(docs)
    return texts.join(_repeats(texts, rule), "doc_id", "left").mapInArrow(
        _remove_repeats, _RESULT_SCHEMA
    )


@staged
def _repeats(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the word offset and length of every span occurrence after the first, grouped by document."""
    join_keys = ["span", "words"]
    spans = write_scratch_table(
        texts.mapInArrow(partial(_hash_spans, rule=rule), _SPAN_SCHEMA)
    )
    span_counts = spans.groupBy(*join_keys).agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("occurrences")
    )
    repeated_spans = write_scratch_table(span_counts.filter(F.col("occurrences") > 1))
    return (
        salted_join(spans, repeated_spans, join_keys, "occurrences", "doc_id")
        .filter(F.col("said_before") | (F.col("doc_id") > F.col("first_doc")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "words")).alias("repeats"))
    )


def _find_sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    is_start = np.concatenate(
        [
            [True],
            _ENDS_SENTENCE[last_byte]
            | (_CLOSES_QUOTE[last_byte] & _ENDS_SENTENCE[prev_byte]),
        ]
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    return np.flatnonzero(is_start)


def _find_sentence_runs(
    sentence_bounds: np.ndarray, text_ends: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start and length in sentences. ``text_ends`` maps each sentence to the end of its text."""
    indices = np.arange(len(sentence_bounds))
    # Only hash the shortest runs that start or end at each boundary, since they cover all longer runs.
    run_ends = np.maximum(
        indices + rule.sentences,
        np.searchsorted(sentence_bounds, sentence_bounds + rule.min_words),
    )
    run_starts = (
        np.searchsorted(sentence_bounds, sentence_bounds - rule.min_words, "right") - 1
    )
    run_starts = np.minimum(indices - rule.sentences, run_starts)
    backward_only = (run_starts >= 0) & (run_ends[np.maximum(run_starts, 0)] != indices)
    start_chunks = [indices[:-1], run_starts[backward_only]]
    end_chunks = [run_ends[:-1], indices[backward_only]]
    for length in range(1, rule.sentences):
        start_chunks.append(
            np.flatnonzero(
                sentence_bounds[length:] - sentence_bounds[:-length] >= rule.long_words
            )
        )
        end_chunks.append(start_chunks[-1] + length)
    starts = np.concatenate(start_chunks)
    ends = np.concatenate(end_chunks)
    within_text = ends <= text_ends[starts]
    return starts[within_text], (ends - starts)[within_text]


def _build_sentence_spans(
    words: TokenizedTexts, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word offset, word count and hash of each sentence run."""
    sentence_bounds = _find_sentence_bounds(words)
    text_bounds = np.searchsorted(sentence_bounds, words.bounds)
    starts, lengths = _find_sentence_runs(
        sentence_bounds, np.repeat(text_bounds[1:], np.diff(text_bounds)), rule
    )
    sentence_hashes = hash_segments(words.hashes, np.diff(sentence_bounds))
    hashes = hash_segments(sentence_hashes[expand_ranges(starts, lengths)], lengths)
    return (
        sentence_bounds[starts],
        sentence_bounds[starts + lengths] - sentence_bounds[starts],
        hashes,
    )


def _build_fallback_spans(
    words: TokenizedTexts,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
    rule: SpanRule,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build spans for passages that contain no sentence run, in the same format as :func:`_build_sentence_spans`."""
    passage_ends = np.arange(len(words.hashes)) + rule.passage_words
    run_ends = np.full(len(words.hashes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(run_ends, run_starts, run_starts + run_lengths)
    # Ignore runs that touch the edge of a passage: another copy may not have a sentence boundary there.
    contains_run = np.minimum.accumulate(run_ends[:0:-1])[::-1] < passage_ends
    within_text = passage_ends <= np.repeat(words.bounds[1:], words.counts)

    @cache_sized
    def find_min_hash_positions(passage_starts: np.ndarray) -> np.ndarray:
        candidates = passage_starts[:, None] + np.arange(
            rule.passage_words - rule.long_words + 1
        )
        return passage_starts + words.hashes[candidates].argmin(axis=1)

    @cache_sized
    def hash_word_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return hash_segments(words.hashes[expand_ranges(starts, lengths)], lengths)

    starts = np.unique(
        find_min_hash_positions(np.flatnonzero(within_text & ~contains_run))
    )
    lengths = np.full(len(starts), rule.long_words)
    return starts, lengths, hash_word_ranges(starts, lengths)


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize(encode_utf8(batch["text"]))
        runs = _build_sentence_spans(words, rule)
        starts, lengths, hashes = map(
            np.concatenate, zip(runs, _build_fallback_spans(words, *runs[:2], rule))
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        spans = pd.DataFrame(
            {
                "doc_id": batch["doc_id"].to_numpy()[text_indices],
                "span": hashes.view(np.int64),
                "words": lengths.astype(np.int32),
                "first": (starts - words.bounds[text_indices]).astype(np.int32),
            }
        )
        yield pa.RecordBatch.from_pandas(
            spans.assign(said_before=spans.duplicated(["doc_id", "span"])), nthreads=1
        )


def _remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = encode_utf8(batch["text"])
        repeat_counts = batch["repeats"].value_lengths().fill_null(0).to_numpy()
        words = tokenize(
            [text if count else b"" for text, count in zip(texts, repeat_counts)]
        )
        starts, lengths = (
            field.to_numpy() for field in batch["repeats"].flatten().flatten()
        )
        removal_mask = _build_coverage_mask(
            starts + np.repeat(words.bounds[:-1], repeat_counts),
            lengths,
            len(words.hashes),
        )

        byte_ranges = np.column_stack([words.starts, words.ends])
        for row in np.flatnonzero(repeat_counts):
            word_slice = slice(words.bounds[row], words.bounds[row + 1])
            texts[row] = _join_remaining_text(
                texts[row],
                byte_ranges[word_slice] - words.text_starts[row],
                removal_mask[word_slice],
            )
        sentence_bounds = _find_sentence_bounds(words)
        fully_removed = (
            sum_segments(removal_mask, sentence_bounds) == np.diff(sentence_bounds)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "removed_sentences": sum_segments(
                    fully_removed, np.searchsorted(sentence_bounds, words.bounds)
                ),
                "removed_words": sum_segments(removal_mask, words.bounds),
            }
        )


def _build_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` that is 1 at positions covered by any range and 0 elsewhere."""
    start_counts, end_counts = (
        np.bincount(edges, minlength=size + 1) for edges in (starts, starts + lengths)
    )
    return np.minimum(np.cumsum(start_counts - end_counts)[:size], 1)


def _join_remaining_text(
    text: bytes, byte_ranges: np.ndarray, removal_mask: np.ndarray
) -> bytes:
    """Join the remaining segments with a newline if the text removed between them had one, otherwise with a space."""
    edges = np.flatnonzero(np.diff(removal_mask, prepend=1, append=1))
    parts, previous_end = [], 0
    for start, end in zip(
        byte_ranges[edges[::2], 0].tolist(), byte_ranges[edges[1::2] - 1, 1].tolist()
    ):
        parts += [b"\n" if b"\n" in text[previous_end:start] else b" ", text[start:end]]
        previous_end = end
    return b"".join(parts[1:])
