"""Test PII seed detection against reference regexes, and pattern bootstrapping. All identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hoopledger.llm import jobs
from hoopledger.llm.personal_data import find_personal_data
from hoopledger.sources.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    index_by_first_column,
    read_rows,
)
from tests.support import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]


def collect_unrecognised_values(matches_df):
    return set(
        collect_rows(matches_df.filter("NOT recognised").select("kind", "value"))
    )


@pytest.fixture(scope="module")
def phone_book(spark):
    """Build a corpus where seeds yield the pattern ``ring me on``, whose matches in turn yield ``hotline``.

    ``order`` is a low-confidence pattern, mostly followed by values that are not phone numbers.
    """
    local_numbers = [f"555-01{number:02}" for number in range(8)]
    texts = [
        *[f"Ring me on +1 202 555 01{number:02} today" for number in range(60)],
        *[f"ring me on {number}" for number in local_numbers],
        *[f"😀 Hotline: {number}" for number in [*local_numbers, "555-0177"]],
        *[
            f"order {number}"
            for number in ["+1 202 555 0100", "+1 202 555 0101", *range(700000, 700010)]
        ],
        "ring me on Monday",
        "555-0100 stands alone here",
    ]
    return documents(spark, enumerate(texts))


def test_seeds_match_reference_rules_on_random_fragments(spark):
    rng = random.Random(2)
    fragments = [
        *" .-+@(😀é\n_7",
        "a@b.c",
        "x.y",
        "10.0.0.255",
        "1.2.3.0256",
        "4111 1111-1111 1111",
        "+1 (202) 555",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    rows += [(None, "a@b.c"), (400, "a@b.c_d@e.f"), (400, "a@b.c_d@e.f")]
    expected = [
        (doc_id, *span)
        for doc_id, text in texts_by_id(rows).items()
        for span in find_reference_spans(text)
    ]
    assert {span[1] for span in expected} == set(REFERENCE_RULES)
    matches_df = find_personal_data(documents(spark, rows)).filter("recognised")
    assert_same_rows(
        collect_rows(matches_df.select("doc_id", "kind", "start", "end")), expected
    )


def test_long_runs_do_not_cause_stack_overflow_or_quadratic_runtime(spark):
    runs = ["a" * 600_000, "7" * 600_000, "7 " * 300_000, "é." * 300_000]
    rows = [*enumerate(f"{run}; a@b.c" for run in runs), (9, "a@b" + ".c" * 300_000)]
    matches_df = find_personal_data(documents(spark, rows)).select(
        "doc_id", "start", "end"
    )
    assert_same_rows(
        collect_rows(matches_df),
        [*[(doc_id, 600_002, 600_007) for doc_id in range(4)], (9, 0, 600_003)],
    )


def test_bootstrapping_learns_new_patterns_from_previous_matches(phone_book):
    first_step_values = {("phone", f"555-01{number:02}") for number in range(8)}
    assert (
        collect_unrecognised_values(
            find_personal_data(phone_book, min_confidence=0.6, max_steps=1)
        )
        == first_step_values
    )

    matches_df = find_personal_data(phone_book, min_confidence=0.6)
    assert collect_unrecognised_values(matches_df) == first_step_values | {
        ("phone", "555-0177")
    }
    assert collect_rows(
        matches_df.filter("value = '555-0177'").select("start", "end")
    ) == [(11, 19)]
    assert matches_df.filter("value = '555-0100'").count() == 3


def test_does_not_learn_common_word_as_pattern(spark):
    texts = [
        f"the cat and the user{number}@mail.example the" for number in range(50)
    ] + ["see the X86-64bit"]
    assert (
        collect_unrecognised_values(
            find_personal_data(documents(spark, enumerate(texts)))
        )
        == set()
    )


def test_custom_seeds_can_introduce_new_pii_kind(spark):
    docs_df = documents(
        spark, [(number, f"my passport no. is XK{number:06}.") for number in range(12)]
    )
    seeds_df = create_local_df(
        spark,
        [(f"XK{number:06}", "passport") for number in range(10)],
        "value string, kind string",
    )
    assert collect_unrecognised_values(find_personal_data(docs_df, seeds_df)) == {
        ("passport", f"XK{number:06}") for number in range(12)
    }


def test_report_matches_reference_on_sample_documents(spark, medium_dir):
    report = index_by_first_column(jobs.personal_data_report(spark, medium_dir))
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in report[doc_id].spans.split(",") if span in spans
        ] == spans
