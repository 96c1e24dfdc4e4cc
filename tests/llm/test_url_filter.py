"""Tests for URL filtering with site rules and the weighted term blocklist. All URLs are synthetic."""

from __future__ import annotations

import re

from hoopledger.llm import jobs
from hoopledger.llm.url_filter import DEFAULT_BLOCKLIST, TermBlocklist, classify_urls
from hoopledger.sources.frames import create_local_df
from tests.llm.support import index_by_first_column, read_rows, with_clashing_columns
from tests.support import collect_rows


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


def classify_and_collect(spark, urls, columns, *args):
    result_df = classify_urls(make_pages_df(spark, enumerate(urls)), *args)
    return dict(
        zip(urls, collect_rows(result_df.orderBy("page_id").select(*columns.split())))
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    expected = {
        "https://A.Example.COM/en/x?q=/a#b": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/casino": (
            "m.www.example.com",
            "/en/casino",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        classify_and_collect(spark, expected, "host path rule verdict", jobs.SITE_RULES)
        == expected
    )


def test_blocks_on_one_strict_term_or_enough_distinct_soft_terms(spark):
    expected = {
        "http://a.org/CASINO7": (1, 0, 0, "block"),
        "http://a.org/%63asino": (1, 0, 0, "block"),
        "http://essex.org/specialist/alphabet": (0, 0, 0, "allow"),
        "http://a.org/écasino": (0, 0, 0, "allow"),
        "http://a.org/adult-education": (0, 1, 1, "allow"),
        "http://poker.org/poker/poker": (0, 3, 1, "allow"),
        "http://a.org/free-live-music": (0, 2, 2, "allow"),
        "http://cheap-pills.org": (0, 2, 2, "block"),
        "http://a.org/" + "x/" * 200_000 + "casino": (1, 0, 0, "block"),
    }
    assert (
        classify_and_collect(
            spark, expected, "strict_hits soft_hits soft_terms verdict"
        )
        == expected
    )


def test_matched_terms_agree_with_regex_on_sample_pages(spark, medium_dir):
    verdicts = index_by_first_column(jobs.url_verdicts(spark, medium_dir))
    terms = {*DEFAULT_BLOCKLIST.strict, *DEFAULT_BLOCKLIST.soft}
    for page_id, url in read_rows(medium_dir, "pages", "page_id", "url"):
        assert verdicts[page_id].terms == ",".join(
            sorted(terms.intersection(re.findall("[a-z]+", url.lower())))
        )
    assert {row.verdict for row in verdicts.values() if row.rule is None} == {
        "allow",
        "block",
    }


def test_handles_null_ids_duplicates_and_empty_inputs(spark):
    rows = [(None, "http://casino.org"), (1, "http://a.org"), (1, "http://a.org")]
    verdicts_df = classify_urls(make_pages_df(spark, rows)).select("page_id", "verdict")
    assert collect_rows(verdicts_df) == [(None, "block"), (1, "allow"), (1, "allow")]
    assert (
        classify_urls(make_pages_df(spark, rows), (), TermBlocklist(frozenset(), {}))
        .filter("verdict = 'block'")
        .isEmpty()
    )
    assert classify_urls(make_pages_df(spark, [])).isEmpty()
