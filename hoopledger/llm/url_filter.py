"""Classify URLs using site rules and a weighted term blocklist, matched with Aho-Corasick."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.llm.documents import lower_ascii

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HIT_TYPES = {
    "strict_hits": "int",
    "soft_hits": "int",
    "soft_terms": "int",
    "soft_weight": "double",
    "terms": "string",
}


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms. Any strict term blocks a URL; soft terms must meet both the count and weight thresholds."""

    strict: frozenset[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# Terms that indicate adult, gambling, pharma, piracy and spam sites. Those weighted 0.5 are also common on other sites.
DEFAULT_BLOCKLIST = TermBlocklist(
    strict=frozenset(
        "porn porno xxx hentai camgirl camgirls casino casinos viagra cialis warez keygen".split()
    ),
    soft={
        **dict.fromkeys(
            "adult sex sexy nude nudes erotic escort escorts fetish".split(), 1.0
        ),
        **dict.fromkeys(
            "bet bets betting gambling jackpot poker roulette slots".split(), 1.0
        ),
        **dict.fromkeys(
            "pills steroids payday replica torrent crack spam ads".split(), 1.0
        ),
        **dict.fromkeys(
            "bonus buy cheap click dating farm free girls hot live loans track webcam win".split(),
            0.5,
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Assign each ``page_id`` and ``url`` a ``verdict`` from the longest matching rule, falling back to the blocklist.

    Terms match case-insensitively anywhere in the percent-decoded URL, unless adjacent to a letter: ``sex`` matches
    ``/sex-1`` but not ``essex``. The result also includes ``host``, ``path``, ``rule``, the ``strict_hits`` and
    ``soft_hits`` counts, the count and total weight of distinct soft terms, and all matched ``terms``.

    Rows are classified independently, so null ids and duplicate rows are preserved. A URL that is null or lacks
    ``://`` has an empty host and path and matches no rule. Ties in rule length go to the first rule listed.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        _count_blocklist_hits(url, blocklist).alias("hits"),
    ).withColumn("rule", _match_longest_rule(F.col("host"), F.col("path"), rules))

    hits, rule = F.col("hits"), F.col("rule")
    meets_soft_thresholds = (hits.soft_terms >= blocklist.min_soft_terms) & (
        hits.soft_weight >= blocklist.min_soft_weight
    )
    verdict = F.coalesce(
        rule["verdict"],
        F.when((hits.strict_hits > 0) | meets_soft_thresholds, BLOCK).otherwise(ALLOW),
    )
    return parsed_urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "hits.*",
    )


def _match_longest_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _count_blocklist_hits(url_col: Column, blocklist: TermBlocklist) -> Column:
    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _HIT_TYPES.items())
    )
    def count_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in {*blocklist.strict, *blocklist.soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            summaries = [
                _summarize_hits(_find_whole_word_hits(automaton, url), blocklist)
                for url in urls
            ]
            yield pd.DataFrame(summaries, columns=list(_HIT_TYPES))

    return count_terms(url_col)


def _find_whole_word_hits(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    padded = f" {unquote(url).lower()} "
    matches = automaton.iter(padded) if len(automaton) else ()
    return [
        term
        for end, term in matches
        if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
    ]


def _summarize_hits(hits: list[str], blocklist: TermBlocklist) -> tuple:
    soft_hits = [term for term in hits if term not in blocklist.strict]
    weights = [blocklist.soft[term] for term in sorted(set(soft_hits))]
    return (
        len(hits) - len(soft_hits),
        len(soft_hits),
        len(weights),
        float(sum(weights)),
        ",".join(sorted(set(hits))),
    )
