"""Detect personal data (PII) by bootstrapping from strictly validated seeds (after Agichtein and Gravano, 2000).

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each
candidate identifier form its context patterns, such as ``call me <number>``. A pattern is scored by the fraction of its
distinct instances that are known identifiers of one kind, and an instance by its trusted patterns. Iterating the two
steps finds identifiers the recognisers miss, such as a phone number without its country code. All steps use Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.llm.documents import get_texts_by_id
from hoopledger.llm.staging import staged
from hoopledger.operators.joins import prepare_skew_join_lookup, salted_join
from hoopledger.scratch import write_scratch_table


@dataclass(frozen=True)
class Recogniser:
    """Detects one kind of personal data: the leftmost non-overlapping matches of ``regex`` that pass ``check``."""

    kind: str
    regex: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    return F.length(_extract_digits(value)).between(16, 19) & (
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching time linear and stack depth
# constant on long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    Recogniser("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Recogniser("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number),
    Recogniser("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# Candidate identifiers: a code of six or more characters with a letter and a digit or @, or six or more digits.
_CODE_CHAR_CLASS = r"[\p{L}0-9@._%+-]"
_CODE_PATTERN = rf"(?<!{_CODE_CHAR_CLASS})(?={_CODE_CHAR_CLASS}*?[0-9@])(?={_CODE_CHAR_CLASS}*?\p{{L}}){_CODE_CHAR_CLASS}{{5,}}[\p{{L}}0-9]"
_NUMBER_PATTERN = r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+"
_PREFILTER_PATTERN = "[0-9@]"

# Number of words before and after the placeholder in each pattern, and the size of the context window in characters.
_PATTERN_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))
_CONTEXT_CHARS = 60
# Pseudocount of non-identifiers added to every pattern, so a few chance matches cannot produce high confidence.
_CONFIDENCE_SMOOTHING = 2
# Minimum ratio of a pattern's support to the identifiers expected next to its rarest word by chance. Without this,
# "the <code>" would be trusted wherever most codes happen to be e-mail addresses.
_MIN_LIFT = 3


@staged
def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    min_confidence: float = 0.65,
    max_steps: int = 4,
) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start``, ``end``, ``value`` and ``confidence``.

    Offsets are zero-based code points, and ``end`` is exclusive. ``recognised`` is true for matches of
    :data:`RECOGNISERS`, which may overlap across kinds; other spans never overlap. ``known`` may supply extra seeds as
    ``value`` and ``kind``, including new kinds. Only patterns that reach ``min_confidence`` discover identifiers, and
    each discovery is at most ``max_steps`` patterns away from a seed, which limits semantic drift.

    Null or empty texts produce no spans. Ties between kinds resolve to the last in alphabetical order. Rows with a
    null id are dropped, and duplicate ids keep the greatest text.
    """
    texts = get_texts_by_id(docs)
    mentions = write_scratch_table(_find_mentions(texts))
    recognised = mentions.filter(F.col("kind").isNotNull())
    candidates = mentions.filter(F.col("kind").isNull())
    seeds = recognised.select("instance", "kind")
    if known is not None:
        seeds = seeds.unionByName(
            known.select(F.lower("value").alias("instance"), "kind").dropna()
        )

    identifiers = _bootstrap_identifiers(
        mentions, seeds, _compute_word_frequencies(texts), min_confidence, max_steps
    )
    discovered = salted_join(
        candidates.drop("kind"), identifiers, ["instance"], "mentions", "doc_id"
    )
    span_cols = ["doc_id", "kind", "start", "end", "value"]
    return recognised.select(
        *span_cols, F.lit(1.0).alias("confidence"), F.lit(True).alias("recognised")
    ).unionByName(
        discovered.select(*span_cols, "confidence", F.lit(False).alias("recognised"))
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return recogniser matches and candidate identifiers (null ``kind``), with their offsets and context patterns."""
    regexes = {recogniser.kind: recogniser.regex for recogniser in RECOGNISERS} | {
        None: f"{_CODE_PATTERN}|{_NUMBER_PATTERN}"
    }
    scans = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("value"),
            F.split("text", regex).alias("before"),
        )
        for kind, regex in regexes.items()
    ]
    values_with_context = F.arrays_zip(
        "before", "value", F.slice("before", 2, F.size("value")).alias("after")
    )
    matches = (
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select("doc_id", F.inline(F.array(*scans)))
        .select(
            "doc_id", "kind", F.posexplode(values_with_context).alias("place", "match")
        )
        .select("doc_id", "kind", "place", "match.*")
        .filter(F.col("value").isNotNull())
        .withColumns(
            {
                "advance": F.length("before") + F.length("value"),
                "patterns": _extract_context_patterns(),
            }
        )
        .drop("before", "after")
    )
    # Spark does not return match offsets, so derive them from a running sum of match and gap lengths.
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("place"))
    return (
        matches.repartition("doc_id")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _compute_word_frequencies(texts: DataFrame) -> DataFrame:
    counts = write_scratch_table(
        texts.select(F.explode(_extract_words(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    return counts.select(
        "word", (F.col("count") / counts.agg(F.sum("count")).scalar()).alias("share")
    )


def _extract_context_patterns() -> Column:
    """Build the context patterns for a ``value`` from the text ``before`` and ``after`` it."""
    before = _extract_words(F.right("before", F.lit(_CONTEXT_CHARS)))
    after = _extract_words(F.left("after", F.lit(_CONTEXT_CHARS)))
    placeholder = F.when(F.col("value").rlike(r"\p{L}"), "<code>").otherwise("<number>")
    patterns = [
        F.when(
            (F.size(before) >= left) & (F.size(after) >= right),
            F.concat_ws(
                " ",
                F.slice(before, -max(left, 1), left),
                placeholder,
                F.slice(after, 1, right),
            ),
        )
        for left, right in _PATTERN_SHAPES
    ]
    return F.array_compact(F.array(*patterns))


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the validated recogniser matches, and the candidate identifiers that do not overlap them."""
    kind = F.col("kind")
    checks = [
        F.when(kind == recogniser.kind, recogniser.check(F.col("value")))
        for recogniser in RECOGNISERS
    ]
    doc_window = Window.partitionBy("doc_id")
    max_prev_end = F.max(F.when(kind.isNotNull(), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    min_next_start = F.min(F.when(kind.isNotNull(), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_prev_end > F.col("start")) | (min_next_start < F.col("end")), F.lit(False)
    )
    return (
        _find_matches(texts)
        .filter(F.coalesce(*checks, F.lit(True)))
        .withColumn("overlaps", overlaps)
        .filter(kind.isNotNull() | ~F.col("overlaps"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "value",
            F.lower("value").alias("instance"),
            "patterns",
        )
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame,
    word_frequencies: DataFrame,
    min_confidence: float,
    max_steps: int,
) -> DataFrame:
    """Return the seeds and discovered identifiers: ``instance``, ``kind``, ``confidence`` and ``mentions`` count."""
    edges = write_scratch_table(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    mention_counts = mentions.groupBy("instance").agg(F.count("*").alias("mentions"))
    scored_seeds = seeds.withColumn("confidence", F.lit(1.0))

    def select_best_kinds(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return write_scratch_table(
            best.select("instance", "best.*").join(mention_counts, "instance")
        )

    identifiers = select_best_kinds(scored_seeds)
    for _ in range(max_steps):
        patterns = write_scratch_table(
            _score_patterns(edges, identifiers).filter(
                F.col("confidence") >= min_confidence
            )
        )
        trusted_patterns = write_scratch_table(
            _filter_by_lift(patterns, identifiers, word_frequencies)
        )
        previous_count = identifiers.count()
        identifiers = select_best_kinds(
            scored_seeds.unionByName(_score_instances(edges, trusted_patterns))
        )
        if identifiers.count() == previous_count:
            break
    return identifiers


def _score_patterns(edges: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Score each pattern per kind as the confidence-weighted fraction of its distinct instances of that kind."""
    support = (
        salted_join(edges, identifiers, ["instance"], "mentions", "pattern", "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"), F.count("*").alias("fillers"))
        .withColumn("fillers", F.sum("fillers").over(Window.partitionBy("pattern")))
    )
    confidence = F.col("support") / (F.col("fillers") + _CONFIDENCE_SMOOTHING)
    return support.select(
        "pattern",
        "kind",
        "support",
        "fillers",
        F.round(confidence, 9).alias("confidence"),
    )


def _filter_by_lift(
    patterns: DataFrame, identifiers: DataFrame, word_frequencies: DataFrame
) -> DataFrame:
    words = patterns.select("pattern", F.explode(F.split("pattern", " ")).alias("word"))
    min_frequencies = (
        words.join(word_frequencies, "word")
        .groupBy("pattern")
        .agg(F.min("share").alias("share"))
    )
    kind_counts = identifiers.groupBy("kind").agg(F.count("*").alias("known"))
    joined = patterns.join(min_frequencies, "pattern").join(
        prepare_skew_join_lookup(kind_counts), "kind"
    )
    return joined.filter(
        F.col("support") >= _MIN_LIFT * F.col("known") * F.col("share")
    ).select(*patterns.columns)


def _score_instances(edges: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Score each instance by its best pattern. A mention's patterns overlap, so their confidences are not summed."""
    matched = salted_join(edges, trusted_patterns, ["pattern"], "fillers", "instance")
    return matched.groupBy("instance", "kind").agg(
        F.max("confidence").alias("confidence")
    )
