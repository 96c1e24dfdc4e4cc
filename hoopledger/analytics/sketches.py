"""Approximate distinct counts and percentiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.functions.measures import decade
from hoopledger.functions.nulls import all_not_null

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {"players": "player_name", "games": "game_id"}

QUANTILE_STATS = ("minutes", "points", "pts_per36", "true_shooting_pct")
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def build_season_sketches(box_scores: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``players`` and ``games`` per season. Duplicate rows do not affect the result."""
    sketches = [
        F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return box_scores.filter(all_not_null("season")).groupBy("season").agg(*sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_season_sketches` output to estimate distinct players and games by season, decade and overall."""
    span_starts = {
        "season": F.col("season"),
        "decade": decade(F.col("season")),
        "all": F.lit(None).cast("int"),
    }
    spans = [
        F.struct(F.lit(span).alias("span"), start.alias("first_season"))
        for span, start in span_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*spans)), *_DISTINCT_COUNT_COLUMNS)
        .groupBy("span", "first_season")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ]
        )
    )


def estimate_stat_quantiles(box_scores: DataFrame) -> DataFrame:
    """Estimate percentiles of single-game statistics per season, with the exact non-null count ``n``."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        F.struct(
            F.lit(stat).alias("stat"),
            F.count(stat).alias("n"),
            F.percentile_approx(
                F.col(stat).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("values"),
        )
        for stat in QUANTILE_STATS
    ]
    return (
        box_scores.filter(all_not_null("season"))
        .groupBy("season")
        .agg(F.array(*summaries).alias("summaries"))
        .select("season", F.inline("summaries"))
        .filter(F.col("n") > 0)
        .select(
            "season",
            "stat",
            "n",
            *[F.col("values")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
        )
    )
