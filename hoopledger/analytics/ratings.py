"""Team and player ratings from game results, computed independently for each season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.teams import unpivot_game_sides
from hoopledger.functions.measures import GAME_MINUTES
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.components import connected_components
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.operators.ridge import MAX_TERMS_PER_TASK, fit_ridge
from hoopledger.scratch import materialize, write_scratch_table

AVERAGE_RATING = 100.0
# Ridge penalties shrink ratings toward the average; player minutes are much less informative than team games.
TEAM_PENALTY = 1.0
PLAYER_PENALTY = 10.0
# Maximum absolute error of any rating compared with the exact solution.
TOLERANCE = 0.001


def assign_leagues(games: DataFrame) -> DataFrame:
    """Return ``season, team, league``, where a league is a connected component of teams linked by games."""
    components = connected_components(games, ["season"], "home_team", "away_team")
    return components.withColumnsRenamed({"node": "team", "component": "league"})


def find_connected_teams(games: DataFrame) -> DataFrame:
    """Return each team's connected component in the season's matchup graph, labeled by its lowest team code."""
    matchups = materialize(
        games.filter(all_not_null("season"))
        .groupBy("season", "home_team", "away_team")
        .count()
    )
    home_game_counts = matchups.groupBy("season", F.col("home_team").alias("team")).agg(
        F.sum("count").alias("hosted")
    )
    teams = materialize(
        assign_leagues(matchups).join(home_game_counts, ["season", "team"], "left")
    )
    league_stats = teams.groupBy("season", "league").agg(
        F.min("team").alias("group_team"),
        F.count("*").alias("group_teams"),
        F.sum("hosted").alias("group_games"),
    )
    joined = teams.join(prepare_skew_join_lookup(league_stats), ["season", "league"])
    return joined.select("season", "team", "group_team", "group_teams", "group_games")


def compute_team_strength(games: DataFrame) -> DataFrame:
    """Fit team ratings to point margins with ridge regression, and compute each team's mean opponent rating."""
    team_games = unpivot_game_sides(
        materialize(games.filter(all_not_null("season"))), "season", "game_id"
    )
    sign = F.when(F.col("is_home"), 1.0).otherwise(-1.0)
    home_margin = sign * F.col("margin")
    terms = team_games.withColumns({"weight": sign, "target": home_margin})
    terms = terms.withColumnsRenamed({"game_id": "equation", "team": "unknown"})
    coefficients = fit_ridge(terms, "season", TEAM_PENALTY, TOLERANCE)
    rating = AVERAGE_RATING + F.col("coefficient")
    ratings = materialize(
        coefficients.select(
            "season", F.col("unknown").alias("team"), rating.alias("rating")
        )
    )
    matchups = team_games.groupBy("season", "team", "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin")
    )
    schedule_strength = (
        matchups.join(
            ratings.withColumnRenamed("team", "opponent"), ["season", "opponent"]
        )
        .groupBy("season", "team")
        .agg(
            F.sum("games").alias("games"),
            F.sum("margin").alias("total_margin"),
            (F.sum(F.col("games") * F.col("rating")) / F.sum("games")).alias(
                "schedule_rating"
            ),
        )
    )
    joined = schedule_strength.join(ratings, ["season", "team"])
    return joined.select(
        "season", "team", "games", "total_margin", "rating", "schedule_rating"
    )


def compute_player_impact(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Compute regularized adjusted plus-minus: a player's margin effect per full game, controlling for other players."""
    game_results = games.filter(all_not_null("season")).select(
        "game_id", "season", "home_team", "margin"
    )
    sign = F.when(F.col("team") == F.col("home_team"), 1).otherwise(-1)
    terms = write_scratch_table(
        box_scores.filter(all_not_null("player_name", "team"))
        .select("game_id", "player_name", "team", "minutes")
        .join(prepare_skew_join_lookup(game_results), "game_id")
        .select(
            "season",
            "minutes",
            F.col("game_id").alias("equation"),
            F.col("player_name").alias("unknown"),
            (sign * F.col("minutes") / GAME_MINUTES).alias("weight"),
            F.col("margin").alias("target"),
        )
    )
    coefficients = fit_ridge(
        terms, "season", PLAYER_PENALTY, TOLERANCE, task_terms=MAX_TERMS_PER_TASK
    )
    playing_time = terms.groupBy("season", "unknown").agg(
        F.count("*").alias("games"), F.sum("minutes").alias("minutes")
    )
    return playing_time.join(coefficients, ["season", "unknown"]).select(
        "season",
        F.col("unknown").alias("player_name"),
        "games",
        "minutes",
        (AVERAGE_RATING + F.col("coefficient")).alias("impact_rating"),
    )
