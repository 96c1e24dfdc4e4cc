"""Game results and team records aggregated from player box scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.functions.measures import decade, safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.ranking import with_rank

# Box score columns required by :func:`aggregate_team_games`.
SUMMED_STATS = ("minutes", "points", "rebounds", "assists", "turnovers")
LINE_COLUMNS = (
    "game_id",
    "team",
    "season",
    "game_date",
    "is_home",
    "win_loss",
    *SUMMED_STATS,
)

# Rest periods of at least this many days share one bucket.
FULL_REST_DAYS = 3
# Exponent on the ratio of points scored to points allowed that best predicts win odds in basketball.
PYTHAGOREAN_EXPONENT = 13.91


def aggregate_team_games(box_scores: DataFrame) -> DataFrame:
    """Aggregate box scores by game and team. ``won`` is a majority vote over the team's rows, or null on a tie."""
    net_win_votes = F.count_if(F.col("win_loss") == "W") - F.count_if(
        F.col("win_loss") == "L"
    )
    return (
        box_scores.filter(all_not_null("game_id", "team"))
        .groupBy("game_id", "team")
        .agg(
            F.min("season").alias("season"),
            F.min("game_date").alias("game_date"),
            F.bool_or("is_home").alias("is_home"),
            F.when(net_win_votes != 0, net_win_votes > 0).alias("won"),
            F.count("*").alias("players"),
            *[F.sum(stat).alias(stat) for stat in SUMMED_STATS],
        )
    )


def pair_team_games(team_games: DataFrame) -> DataFrame:
    """Combine :func:`aggregate_team_games` output into one row per game, with a ``sides`` count and a ``status``.

    A game is ``complete`` if it has exactly one home and one away side, both with non-null points, ``waiting`` if it
    has a single side, and ``irregular`` otherwise. Teams and scores are populated only for complete games.
    """
    is_home = F.col("is_home")
    side_struct = F.struct("team", "points", "season", "game_date", "won")
    games = team_games.groupBy("game_id").agg(
        F.count("*").alias("sides"),
        (
            (F.count("*") == 2) & (F.count_if(is_home) == 1) & (F.count("points") == 2)
        ).alias("complete"),
        F.min("season").alias("first_season"),
        F.max(F.when(is_home, side_struct)).alias("home"),
        F.max(F.when(~is_home, side_struct)).alias("away"),
    )
    is_complete = F.col("complete")
    return games.withColumns(
        {name: F.when(is_complete, F.col(name)) for name in ("home", "away")}
    ).select(
        "game_id",
        "sides",
        F.when(is_complete, "complete")
        .when(F.col("sides") == 1, "waiting")
        .otherwise("irregular")
        .alias("status"),
        F.when(is_complete, F.col("home.season"))
        .otherwise(F.col("first_season"))
        .alias("season"),
        "home.game_date",
        F.col("home.team").alias("home_team"),
        F.col("away.team").alias("away_team"),
        F.col("home.points").alias("home_points"),
        F.col("away.points").alias("away_points"),
        (F.col("home.points") - F.col("away.points")).alias("margin"),
        F.col("home.won").alias("home_won"),
    )


def get_game_results(team_games: DataFrame) -> DataFrame:
    """Return complete games. ``home_won`` is the recorded result; ``margin`` may disagree if rows are missing."""
    return (
        pair_team_games(team_games)
        .filter(F.col("status") == "complete")
        .drop("sides", "status")
    )


def unpivot_game_sides(games: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each game into two rows, with ``passthrough_cols`` and ``team, opponent, is_home, margin, won``."""

    def build_side(team_col: str, opponent_col: str, is_home: bool) -> Column:
        return F.struct(
            F.col(team_col).alias("team"),
            F.col(opponent_col).alias("opponent"),
            F.lit(is_home).alias("is_home"),
            (F.col("margin") if is_home else -F.col("margin")).alias("margin"),
            (F.col("home_won") == is_home).alias("won"),
        )

    sides = F.array(
        build_side("home_team", "away_team", True),
        build_side("away_team", "home_team", False),
    )
    return games.select(*passthrough_cols, F.inline(sides))


def team_records(team_games: DataFrame) -> DataFrame:
    """Compute wins, losses and scoring per season and team, including games where the opponent's row is missing."""
    won = F.col("won")
    return (
        team_games.filter(all_not_null("season"))
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            F.count_if(won).alias("wins"),
            F.count_if(~won).alias("losses"),
            F.count_if(won & F.col("is_home")).alias("home_wins"),
            safe_divide(F.count_if(won), F.count(won)).alias("win_pct"),
            F.avg("points").alias("points_per_game"),
        )
    )


def compute_standings(team_records: DataFrame) -> DataFrame:
    """Rank teams by win percentage within each season."""
    return with_rank(
        team_records, ["season"], "win_pct", "season_rank", highest_first=True
    )


def compute_rest_effects(team_games: DataFrame) -> DataFrame:
    """Compute win percentage by decade and rest days since the team's previous game in the same season."""
    # The input is aggregated to one row per team and date, which bounds the size of each window partition.
    schedule_window = Window.partitionBy("season", "team").orderBy("game_date")
    rest_days = F.least("free_days", F.lit(FULL_REST_DAYS))
    return (
        team_games.filter(all_not_null("season", "game_date"))
        .groupBy("season", "team", "game_date")
        .agg(F.count("won").alias("games"), F.count_if("won").alias("wins"))
        .withColumn(
            "free_days",
            F.datediff("game_date", F.lag("game_date").over(schedule_window)) - 1,
        )
        .filter(all_not_null("free_days"))
        .groupBy(decade(F.col("season")).alias("decade"), rest_days.alias("rest_days"))
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .withColumn("win_pct", safe_divide(F.col("wins"), F.col("games")))
    )


def compute_expected_wins(games: DataFrame) -> DataFrame:
    """Compute Pythagorean expected wins and ``luck`` (actual minus expected wins) per season and team."""
    decided_games = games.filter(all_not_null("season", "home_won"))
    team_points = F.when(F.col("is_home"), F.col("home_points")).otherwise(
        F.col("away_points")
    )
    scored = F.col("points_for")
    allowed = F.col("points_against")
    odds_against = F.when(
        allowed >= 0, F.pow(safe_divide(allowed, scored), PYTHAGOREAN_EXPONENT)
    )
    return (
        unpivot_game_sides(decided_games, "season", "home_points", "away_points")
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
            F.sum(team_points).alias("points_for"),
            F.sum(team_points - F.col("margin")).alias("points_against"),
        )
        .withColumn("expected_wins", F.col("games") / (1 + odds_against))
        .withColumn("luck", F.col("wins") - F.col("expected_wins"))
    )
