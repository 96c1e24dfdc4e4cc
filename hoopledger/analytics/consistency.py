"""Reconciliation checks for values that the exports report in more than one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning
from hoopledger.analytics.views import PLAYER_SEASON_KEY, STINT_KEY
from hoopledger.functions.measures import safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.dedupe import deduplicate_by_key
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.operators.ranking import compute_distribution, quantile
from hoopledger.scratch import materialize
from hoopledger.sources.layouts import ROW_INDEX, SEASON_STATS

# Absolute tolerance for comparing two averages that are each rounded to one decimal.
PPG_TOLERANCE = 0.15
# Relative tolerance for an inflation-adjusted salary, on top of the error from truncating to whole dollars.
INFLATION_TOLERANCE = 0.01


def reconcile_sources(averages: DataFrame, stats: DataFrame) -> DataFrame:
    """Compare each stint as computed from box scores with the same stint in the season-statistics export."""

    def prepare_source(stints: DataFrame, source: str, ppg_col: str) -> DataFrame:
        return stints.filter(all_not_null(*STINT_KEY)).select(
            *STINT_KEY,
            F.col("games_played").alias(f"{source}_games"),
            F.col(ppg_col).alias(f"{source}_ppg"),
            F.lit(True).alias(f"in_{source}"),
        )

    status = (
        F.when(F.col("in_stats").isNull(), "box_only")
        .when(F.col("in_box").isNull(), "stats_only")
        .otherwise(_get_match_status("box", "stats"))
    )
    joined = prepare_source(averages, "box", "ppg").join(
        prepare_source(stats, "stats", "points"), list(STINT_KEY), "full"
    )
    return joined.select(
        *STINT_KEY,
        "box_games",
        "stats_games",
        "box_ppg",
        "stats_ppg",
        status.alias("status"),
    )


def reconcile_total_rows(raw_stats: DataFrame) -> DataFrame:
    """Compare each traded player's season total row with the aggregate of their stints.

    Cleaning drops the total rows, so a stint that is missing from the export would otherwise go unnoticed.
    """
    keyed_stats = cleaning.typed(raw_stats, SEASON_STATS).filter(
        all_not_null(*STINT_KEY)
    )
    is_total = F.col("team") == cleaning.TOTAL_ROW_TEAM
    games = F.col("games_played")
    ppg = F.col("points")
    games_with_ppg = F.when(~is_total & ppg.isNotNull(), games)
    player_seasons = (
        deduplicate_by_key(keyed_stats, STINT_KEY, ROW_INDEX)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.bool_or(is_total).alias("has_total"),
            F.count_if(~is_total).alias("stints"),
            F.sum(F.when(~is_total, games)).alias("stint_games"),
            F.max(F.when(is_total, games)).alias("total_games"),
            safe_divide(F.sum(games_with_ppg * ppg), F.sum(games_with_ppg)).alias(
                "stint_ppg"
            ),
            F.max(F.when(is_total, ppg)).alias("total_ppg"),
        )
    )
    has_total = F.col("has_total")
    was_traded = F.col("stints") > 1
    status = (
        F.when(~has_total, "total_missing")
        .when(~was_traded, "stints_missing")
        .otherwise(_get_match_status("stint", "total"))
    )
    return (
        player_seasons.filter(has_total | was_traded)
        .withColumn("status", status)
        .drop("has_total")
    )


def find_inflation_outliers(salaries: DataFrame) -> DataFrame:
    """Return positive salaries whose adjusted amount is ``missing`` or ``out_of_line``, with the expected amount.

    The exports have no price index, so each season's inflation factor is the median ratio of adjusted to nominal salary.
    """
    nominal = F.col("salary")
    adjusted = F.col("salary_inflation_adj")
    factor = F.col("season_factor")
    valid_salaries = materialize(
        salaries.filter(all_not_null("season") & (nominal > 0))
    )
    ratios = compute_distribution(
        valid_salaries.select("season", (adjusted / nominal).alias("ratio")),
        ["season"],
        "ratio",
    )
    season_factors = ratios.groupBy("season").agg(
        quantile("ratio", 0.5).alias("season_factor")
    )
    expected = nominal * factor
    tolerance = INFLATION_TOLERANCE * F.abs(expected) + F.abs(factor) + 1
    problem = F.when(adjusted.isNull(), "missing").when(
        F.abs(adjusted - expected) > tolerance, "out_of_line"
    )
    return (
        valid_salaries.join(prepare_skew_join_lookup(season_factors), "season", "left")
        .select(
            *valid_salaries.columns,
            factor,
            expected.alias("expected_inflation_adj"),
            problem.alias("problem"),
        )
        .filter(all_not_null("problem"))
    )


def _get_match_status(left_prefix: str, right_prefix: str) -> Column:
    """Return the match status of two sources' ``_games`` and ``_ppg`` columns, using null-safe comparison."""
    left_ppg = F.col(f"{left_prefix}_ppg")
    right_ppg = F.col(f"{right_prefix}_ppg")
    # Round so that floating-point error cannot fail a difference that is exactly at the tolerance.
    within_tolerance = F.round(F.abs(left_ppg - right_ppg), 9) <= PPG_TOLERANCE
    return (
        F.when(
            ~F.col(f"{left_prefix}_games").eqNullSafe(F.col(f"{right_prefix}_games")),
            "games_differ",
        )
        .when(within_tolerance | (left_ppg.isNull() & right_ppg.isNull()), "agree")
        .otherwise("points_differ")
    )
