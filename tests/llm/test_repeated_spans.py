"""Test sentence span deduplication against hand-written cases and a single-pass Python reference."""

from __future__ import annotations

import random
import re
from itertools import accumulate, pairwise

import pytest

from hoopledger.llm import jobs
from hoopledger.llm.repeated_spans import SpanRule, remove_repeated_spans
from hoopledger.llm.words import tokenize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    index_by_first_column,
    make_random_text,
    read_rows,
    words_of,
)
from tests.support import collect_rows


def split_sentences(text):
    sentences = []
    for line in text.split("\n"):
        sentences.append([])
        for word in words_of(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append([])
    return [tuple(sentence) for sentence in sentences if sentence]


def find_accepted_spans(sentences, rule):
    """Yield every sentence range that the rule accepts, up to a length at which all ranges qualify."""
    for start in range(len(sentences)):
        num_words = 0
        for end in range(start + 1, min(start + rule.min_words, len(sentences)) + 1):
            num_words += len(sentences[end - 1])
            if num_words >= (
                rule.long_words if end - start < rule.sentences else rule.min_words
            ):
                yield start, end


def find_min_hash_spans(text, sentence_spans, rule):
    """Return the span starting at the minimum-hash word of each passage that encloses no sentence span."""
    hashes = tokenize([text.encode()]).hashes.tolist()
    covered_passages = {
        passage_start
        for start, end in sentence_spans
        for passage_start in range(end - rule.passage_words + 1, start)
    }
    starts = {
        min(
            range(
                passage_start, passage_start + rule.passage_words - rule.long_words + 1
            ),
            key=hashes.__getitem__,
        )
        for passage_start in range(len(hashes) - rule.passage_words + 1)
        if passage_start not in covered_passages
    }
    return [(start, start + rule.long_words) for start in sorted(starts)]


def assert_matches_reference(result_df, texts, rule):
    rows_by_id = index_by_first_column(result_df)
    seen = set()
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        sentences, words, removed_positions = (
            split_sentences(text),
            words_of(text),
            set(),
        )
        bounds = [0, *accumulate(map(len, sentences))]
        spans = [
            (bounds[start], bounds[end], tuple(sentences[start:end]))
            for start, end in find_accepted_spans(sentences, rule)
        ]
        min_hash_spans = find_min_hash_spans(text, [span[:2] for span in spans], rule)
        for start, end, content in spans + [
            (start, end, tuple(words[start:end])) for start, end in min_hash_spans
        ]:
            if content in seen:
                removed_positions.update(range(start, end))
            seen.add(content)
        num_removed_sentences = sum(
            removed_positions.issuperset(range(start, end))
            for start, end in pairwise(bounds)
        )
        assert rows_by_id[doc_id][2:] == (num_removed_sentences, len(removed_positions))
        assert words_of(rows_by_id[doc_id].text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or rows_by_id[doc_id].text == text


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    rows = [
        (3, "Étude.\nONE a.  Two b!\tThree c? Last."),
        (1, "  One a. Two b! Three c?\n"),
        (2, "One a. Two b! Other."),
        (4, "X. Y. Z. Then. X. Y. Z. End"),
        (5, "One a. Two b! Three c?"),
    ]
    assert sorted(
        collect_rows(
            remove_repeated_spans(documents(spark, rows), SpanRule(min_words=3))
        )
    ) == [
        (1, "  One a. Two b! Three c?\n", 0, 0),
        (2, "One a. Two b! Other.", 0, 0),
        (3, "Étude.\nLast.", 3, 6),
        (4, "X. Y. Z. Then. End", 3, 3),
        (5, "", 3, 6),
    ]


def test_handles_edge_cases_long_texts_and_heavily_duplicated_passage(spark):
    rng = random.Random(1)
    sentence_pool = [
        make_random_text(seed, rng.choice([1, 2, 9, 30, 55]))
        + rng.choice([". ", "\n", '?" '])
        for seed in range(25)
    ]
    rows = [
        (
            doc_id,
            "".join(rng.choices(sentence_pool, k=8) + sentence_pool[:4] * (doc_id % 3)),
        )
        for doc_id in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, make_random_text(1, 200_000) + "\n" + "".join(sentence_pool[:4])),
        (501, "Again and again. " * 20_000),
    ]
    assert_matches_reference(
        remove_repeated_spans(documents(spark, rows)), texts_by_id(rows), SpanRule()
    )


@pytest.mark.parametrize("sentence_words", [7, 17, 30, 1000])
def test_deduplicates_fifty_word_passages_at_any_offset(spark, sentence_words):
    original = [
        f"shared{n}" + "." * (n % sentence_words == sentence_words - 1)
        for n in range(120)
    ]
    unique_contexts = {
        n: (make_random_text(2 * n, 60), make_random_text(2 * n + 1, 60))
        for n in range(1, 70)
    }
    rows = [
        (n, " ".join([prefix, *original[n : n + 50], suffix]))
        for n, (prefix, suffix) in unique_contexts.items()
    ]
    rows_by_id = index_by_first_column(
        remove_repeated_spans(documents(spark, [(0, " ".join(original)), *rows]))
    )
    assert rows_by_id[0].text == " ".join(original)
    for n, (prefix, suffix) in unique_contexts.items():
        assert 20 <= rows_by_id[n].removed_words <= 50
        assert rows_by_id[n].text.startswith(prefix) and rows_by_id[n].text.endswith(
            suffix
        )


def test_rejects_long_words_greater_than_passage_words():
    with pytest.raises(ValueError, match="passage_words"):
        SpanRule(long_words=60)


def test_matches_reference_on_sample_documents(spark, small_dir):
    texts = texts_by_id(read_rows(small_dir, "documents", "doc_id", "text"))
    assert_matches_reference(
        jobs.texts_without_repeats(spark, small_dir), texts, SpanRule()
    )
