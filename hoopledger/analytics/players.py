"""Player season aggregates across all teams, teammate pair records and aging curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.views import PLAYER_SEASON_KEY, REGULAR_MIN_GAMES
from hoopledger.functions.measures import per36, safe_divide, true_shooting
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.cooccurrence import find_shared_memberships
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.operators.ranking import filter_top_ranks, with_rank_counts
from hoopledger.scratch import materialize

LEADER_CATEGORIES = ("points", "rebounds", "assists", "steals", "blocks")
PARTNERSHIP_MIN_GAMES = 50


def compute_season_totals(box_scores: DataFrame) -> DataFrame:
    """Compute totals per player and season. Each rate uses totals over the rows where all its inputs are non-null."""

    def sum_complete_rows(*columns: str) -> list[Column]:
        return [F.sum(F.when(all_not_null(*columns), F.col(name))) for name in columns]

    return (
        box_scores.filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            F.count_distinct("team").alias("teams"),
            F.sum("minutes").alias("minutes"),
            F.sum("points").alias("points"),
            *[
                safe_divide(
                    *sum_complete_rows(f"{shot}_made", f"{shot}_attempted")
                ).alias(f"{shot}_pct")
                for shot in ("fg", "fg3", "ft")
            ],
            true_shooting(
                *sum_complete_rows("points", "fg_attempted", "ft_attempted")
            ).alias("true_shooting_pct"),
            per36(*sum_complete_rows("points", "minutes")).alias("pts_per36"),
        )
    )


def get_season_leaders(
    box_scores: DataFrame, top_n: int = 10, min_games: int = REGULAR_MIN_GAMES
) -> DataFrame:
    """Return the top per-game averages by season and category, requiring at least ``min_games`` non-null values."""
    category_aggs = [
        F.struct(
            F.lit(name).alias("category"),
            F.count(name).alias("games"),
            F.sum(name).alias("total"),
        )
        for name in LEADER_CATEGORIES
    ]
    qualified = (
        box_scores.filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.array(*category_aggs).alias("categories"))
        .select(*PLAYER_SEASON_KEY, F.inline("categories"))
        .filter(F.col("games") >= min_games)
        .select("season", "category", "player_name", "games", "total")
        .withColumn("per_game", safe_divide(F.col("total"), F.col("games")))
    )
    return filter_top_ranks(
        qualified, ["season", "category"], "per_game", "leader_rank", top_n
    )


def compute_home_away_splits(box_scores: DataFrame) -> DataFrame:
    """Compute home and away games, wins, scoring and true shooting per player and season."""
    venue_filters = {"home": F.col("is_home"), "away": ~F.col("is_home")}
    measures = {
        "games": F.count_if,
        "wins": lambda condition: F.count_if(condition & (F.col("win_loss") == "W")),
        "ppg": lambda condition: F.avg(F.when(condition, F.col("points"))),
        "ts_pct": lambda condition: F.avg(
            F.when(condition, F.col("true_shooting_pct"))
        ),
    }
    agg_exprs = [
        measure(condition).alias(f"{venue}_{name}")
        for name, measure in measures.items()
        for venue, condition in venue_filters.items()
    ]
    return (
        box_scores.filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*agg_exprs)
    )


def compute_era_adjusted_scoring(
    box_scores: DataFrame, min_games: int = REGULAR_MIN_GAMES
) -> DataFrame:
    """Compute each qualified player's scoring index, z-score and percentile among that season's qualified players."""
    ppg = F.col("ppg")
    qualified = materialize(
        box_scores.filter(all_not_null(*PLAYER_SEASON_KEY, "points"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.count("*").alias("games"), F.avg("points").alias("ppg"))
        .filter(F.col("games") >= min_games)
    )
    season_baselines = qualified.groupBy("season").agg(
        F.avg(ppg).alias("field_mean"),
        F.when(F.min(ppg) < F.max(ppg), F.stddev_pop(ppg)).alias("field_deviation"),
    )
    return (
        with_rank_counts(qualified, ["season"], "ppg")
        .join(prepare_skew_join_lookup(season_baselines), "season")
        .select(
            *qualified.columns,
            F.try_divide(100 * ppg, "field_mean").alias("scoring_index"),
            safe_divide(ppg - F.col("field_mean"), F.col("field_deviation")).alias(
                "z_score"
            ),
            ((F.col("below") + F.col("ties")) / F.col("size")).alias("percentile"),
        )
    )


def compute_teammate_pair_records(
    box_scores: DataFrame, min_games: int = PARTNERSHIP_MIN_GAMES
) -> DataFrame:
    """Compute the record of each pair of teammates who played at least ``min_games`` games together."""
    appearances = box_scores.filter(
        all_not_null("player_name", "game_id", "team")
    ).select(
        "player_name",
        "team",
        "game_id",
        "game_date",
        (F.col("win_loss") == "W").alias("won"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
    )
    return (
        find_shared_memberships(
            appearances, "player_name", ["team", "game_id"], min_games
        )
        .groupBy(
            F.col("a.player_name").alias("player_a"),
            F.col("b.player_name").alias("player_b"),
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("a.won") & F.col("b.won")).alias("wins"),
            F.sum(F.col("a.points") + F.col("b.points")).alias("combined_points"),
            F.min(F.least("a.game_date", "b.game_date")).alias("first_date"),
            F.max(F.greatest("a.game_date", "b.game_date")).alias("last_date"),
        )
        .filter(F.col("games") >= min_games)
    )


def compute_aging_curve(
    stats: DataFrame, min_games: int = REGULAR_MIN_GAMES
) -> DataFrame:
    """Compute qualified players' mean scoring and minutes at each age and in the next season, from season statistics.

    Pairing consecutive seasons of the same player limits survivorship bias.
    """
    games = F.col("games_played")
    player_seasons = (
        stats.filter(
            (games > 0)
            & all_not_null(*PLAYER_SEASON_KEY, "age", "points", "minutes_played")
        )
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.min("age").alias("age"),
            F.sum(games).alias("games"),
            (F.sum(games * F.col("points")) / F.sum(games)).alias("ppg"),
            (F.sum(games * F.col("minutes_played")) / F.sum(games)).alias("mpg"),
        )
        .filter(F.col("games") >= min_games)
    )
    # One row per player and season, so the number of seasons bounds each window partition.
    career_window = Window.partitionBy("player_name").orderBy("season")
    is_consecutive = [
        F.col("next")[name].cast("bigint") - F.col(name) == 1
        for name in ("season", "age")
    ]
    return (
        player_seasons.withColumn(
            "next", F.lead(F.struct("season", "age", "ppg", "mpg")).over(career_window)
        )
        .filter(is_consecutive[0] & is_consecutive[1])
        .groupBy("age")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("ppg").alias("ppg_before"),
            F.avg("next.ppg").alias("ppg_after"),
            F.avg("mpg").alias("mpg_before"),
            F.avg("next.mpg").alias("mpg_after"),
        )
    )
