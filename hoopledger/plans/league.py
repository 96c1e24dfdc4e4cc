"""League-wide reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import cleaning, sketches, views
from hoopledger.plans import inputs
from hoopledger.sources.layouts import BOX_SCORES
from hoopledger.workspace import Workspace


def league_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league-wide scoring, rebounding, passing and shooting per season."""
    return views.league_trends(inputs.lines(spark, data_dir))


def approx_distinct_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-season sketches and use them to estimate distinct players and games per season, decade and overall."""
    valid_lines = cleaning.typed(
        inputs.raw(spark, data_dir, BOX_SCORES), BOX_SCORES
    ).filter(cleaning.is_valid_row(BOX_SCORES))
    season_sketches = Workspace(spark, out_dir).write(
        sketches.build_season_sketches(valid_lines), "season_sketches"
    )
    return sketches.estimate_distinct_counts(season_sketches)


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of single-game minutes, scoring and efficiency per season."""
    return sketches.estimate_stat_quantiles(inputs.lines(spark, data_dir))
