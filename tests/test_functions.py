"""Tests for cell parsers, rounding and basketball metrics. The malformed values are synthetic."""

from __future__ import annotations

import math
import re
from datetime import date
from fractions import Fraction

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from hoopledger.functions import measures
from hoopledger.functions.names import normalize_name
from hoopledger.functions.parsing import (
    parse_date,
    parse_dollars,
    parse_double,
    parse_integer,
)
from hoopledger.functions.rounding import rounded_mean_sql, rounded_quotient_sql
from hoopledger.sources.frames import create_local_df
from tests.support import settings

NON_NUMERIC_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "-",
        ".",
        "n/a",
        "nan",
        "NaN",
        "inf",
        "-Infinity",
        "12:30",
        "45%",
        "5d",
        "5f",
        "0x1p3",
        "1e",
        "1 2",
    ]
    + ["1_000", "\t5", "5\n", "٥"]
)
APRIL_FIFTH = date(2019, 4, 5)
PARSER_CASES = {
    parse_integer: {
        "5": 5,
        "5.0": 5,
        "5.7": 5,
        "-5.7": -5,
        " +5 ": 5,
        ".5": 0,
        "5.": 5,
        "1.5e2": 150,
        "007": 7,
    }
    | {
        "2147483647.5": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1e999": None,
    }
    | NON_NUMERIC_CASES,
    parse_double: {
        "12.5": 12.5,
        " .5 ": 0.5,
        "-1E-2": -0.01,
        "0.455": 0.455,
        "1e999": None,
        "9" * 400: None,
    }
    | NON_NUMERIC_CASES,
    parse_dollars: {
        "$1,250,000": 1_250_000,
        "$12.50": 12,
        "-$5": -5,
        "$-.9": 0,
        "$1e3": 1000,
        "$1.2M": None,
    }
    | {
        "$9,223,372,036,854,775,807.99": 2**63 - 1,
        "$9,223,372,036,854,775,808": None,
        "<td>$5</td>" * 500: None,
    }
    | NON_NUMERIC_CASES,
    parse_date: dict.fromkeys(
        ["APR 05, 2019", "Apr 5, 2019", "aPRIL 5, 2019", "2019-04-05"], APRIL_FIFTH
    )
    | {"Feb 29, 1952": date(1952, 2, 29)}
    | dict.fromkeys(
        [
            "Feb 30, 2019",
            "Apr 05, 2019 x",
            "Abc 5, 2019",
            "Sept 5, 2019",
            "2019-4-5",
            "2019",
            None,
        ]
    ),
}


def evaluate(spark, column, rows, schema):
    """Evaluate the column for each row using Spark code generation, as it would run on a large table."""
    indexed_df = create_local_df(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        f"number int, {schema}",
    )
    return [
        value
        for _, value in sorted(
            indexed_df.repartition(2).select("number", column).collect()
        )
    ]


def parse_cells(spark, parser, cells):
    return dict(
        zip(
            cells,
            evaluate(spark, parser("cell"), [(cell,) for cell in cells], "cell string"),
        )
    )


def round_half_up(quotient: Fraction, digits: int) -> float:
    return (
        math.copysign(math.floor(abs(quotient) * 10**digits + Fraction(1, 2)), quotient)
        / 10**digits
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES)
def test_parsers_return_parsed_value_or_null(spark, parser, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            parse_cells(spark, parser, list(PARSER_CASES[parser]))
            == PARSER_CASES[parser]
        )


@hypothesis.settings(max_examples=5, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    strategies.lists(
        strategies.text("0159.+-eE dfxp", max_size=6), min_size=100, max_size=200
    )
)
def test_parse_double_accepts_only_finite_numeric_strings(spark, cells):
    def expected_value(cell):
        numeric_match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell)
        return float(cell) if numeric_match and math.isfinite(float(cell)) else None

    assert parse_cells(spark, parse_double, cells) == {
        cell: expected_value(cell) for cell in cells
    }


def test_per36_rounds_exact_halves_away_from_zero(spark):
    cases = [(amount, tenths) for amount in range(-9, 61) for tenths in range(1, 530)]
    rate = F.expr(rounded_quotient_sql("amount * 36", "tenths / 10", 1))
    expected = [
        round_half_up(Fraction(360 * amount, tenths), 1) for amount, tenths in cases
    ]
    assert evaluate(spark, rate, cases, "amount int, tenths int") == expected


def test_true_shooting(spark):
    cases = {
        (20, 15, 5): 0.581,
        (3, 1, 0): 1.5,
        (9, 8, 0): 0.563,
        (0, 0, 0): None,
        (10, None, 2): None,
    }
    true_shooting = F.round(
        measures.true_shooting(F.col("points"), F.col("shots"), F.col("free_throws")), 3
    )
    assert evaluate(
        spark, true_shooting, cases, "points int, shots int, free_throws int"
    ) == list(cases.values())


def test_is_home_requires_exact_vs_marker(spark):
    matchups = [("A vs. B",), ("A @ B",), ("A vs B",), ("A VS. B",), (None,)]
    assert (
        evaluate(spark, measures.is_home(F.col("text")), matchups, "text string")
        == [True] + [False] * 4
    )


def test_overpay(spark):
    cases = {
        (150, 100.0): (50, 50),
        (150, 0.0): (150, None),
        (100, -50.0): (150, -300),
        (100, 102.5): (-3, -2.4),
    }
    salary_cols = F.col("actual"), F.col("predicted")
    overpay = F.struct(
        measures.overpay_amount(*salary_cols), measures.overpay_pct(*salary_cols)
    )
    assert evaluate(spark, overpay, cases, "actual bigint, predicted double") == list(
        cases.values()
    )


def test_decades_round_down(spark):
    seasons = [(1999,), (2000,), (-1,), (None,)]
    assert evaluate(spark, measures.decade(F.col("season")), seasons, "season int") == [
        1990,
        2000,
        -10,
        None,
    ]


def test_rounded_mean_uses_decimal_value(spark):
    groups = {
        "half": [0.501, 0.502] * 500,
        "negative": [-0.501, -0.502],
        "gap": [1.0, 0.1, None],
        "none": [None],
    }
    values_df = create_local_df(
        spark,
        [(name, v) for name in groups for v in groups[name]],
        "name string, value double",
    )
    means_df = (
        values_df.repartition(7)
        .groupBy("name")
        .agg(F.expr(rounded_mean_sql("value", 3)))
    )
    assert dict(means_df.collect()) == {
        "half": 0.502,
        "negative": -0.502,
        "gap": 0.55,
        "none": None,
    }


def test_rounded_mean_preserves_precision_without_overflow(spark):
    groups = {
        0.499: [0.4994999999],
        0.001: [0.0009999999999, 1e-13],
        1e300: [1e300],
        1.7e308: [1.7e308] * 2,
    }
    groups |= {
        12345678901.001: [12345678901.001, 12345678901.0] * 999,
        -0.0 + 0: [-0.0004],
    }
    values_df = create_local_df(
        spark,
        [(mean, v) for mean in groups for v in groups[mean]],
        "mean double, value double",
    )
    means_df = (
        values_df.repartition(7)
        .groupBy("mean")
        .agg(F.expr(rounded_mean_sql("value", 3)))
    )
    assert all(
        repr(actual) == repr(expected) for expected, actual in means_df.collect()
    )


def test_quotients_of_large_amounts_are_exact(spark):
    cases = {
        (10**15, 1): 1e15,
        (10**15 + 1, 2): 5e14 + 1,
        (-(10**15) - 1, 2): -5e14 - 1,
        (2**63 - 1, 1): 2.0**63,
    }
    cases |= {(10**18 - 1, 2 * 10**18): 0, (1, 0): None, (1, -1): None, (None, 1): None}
    quotient = F.expr(rounded_quotient_sql("amount", "points", 0, "bigint"))
    assert evaluate(spark, quotient, cases, "amount bigint, points bigint") == list(
        cases.values()
    )


def test_parse_integer_truncates_long_fractions(spark):
    cases = {
        "19.99999999999999999": 19,
        " -0.99999999999999999999": 0,
        "2147483647.9999999999": 2**31 - 1,
    }
    cases |= {
        "1.999999999999999999e1": 19,
        "0000000000000000000012": 12,
        "1234567890123456789": None,
    }
    assert parse_cells(spark, parse_integer, cases) == cases


def test_normalize_name_lowercases_and_strips_accents_and_non_letters(spark):
    names = {
        " José  O'Neal Jr.*": "joseonealjr",
        "JOSÉ": "jose",
        "Łukasz 李": "łukasz李",
        "23": "",
        None: None,
    }
    assert evaluate(
        spark, normalize_name(F.col("name")), [(name,) for name in names], "name string"
    ) == list(names.values())
