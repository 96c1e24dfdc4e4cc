"""Monte Carlo forecasts of each season's final standings, as of the end of its first calendar year."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics import elo, ratings
from hoopledger.analytics.teams import unpivot_game_sides
from hoopledger.analytics.views import TEAM_SEASON_KEY
from hoopledger.operators.joins import prepare_skew_join_lookup, disable_broadcast
from hoopledger.scratch import write_scratch_table
from hoopledger.session import run_concurrently

# With this many simulations, the standard error of an estimated probability is at most 0.0063.
NUM_SIMULATIONS = 6400

# Approximate win counters per task, one per team and simulation. Larger leagues split simulations across tasks.
_TASK_COUNTS = 2**23
_LEAGUE_KEYS = ["season", "group_team"]
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_5 = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
    np.uint64,
)


def forecast_season_outlook(
    games: DataFrame, num_simulations: int = NUM_SIMULATIONS
) -> DataFrame:
    """Forecast each team's final record from its wins and Elo rating at the end of the season's first calendar year.

    ``first_place_chance`` is the fraction of simulations of the remaining games in which the team has the best win
    rate in its group of connected teams. Tied teams split first place equally.
    """
    games = write_scratch_table(games)
    rated_df = elo.filter_rated_games(games).withColumn(
        "played", F.year("game_date") <= F.col("season")
    )
    jobs = (
        lambda: elo.compute_elo_ratings(rated_df.filter("played")),
        lambda: ratings.find_connected_teams(games),
    )
    daily_ratings_df, groups_df = run_concurrently(
        games.sparkSession, lambda job: job(), jobs
    )

    team_games_df = unpivot_game_sides(rated_df, "season", "game_id", "played")
    is_played = F.col("played")
    agg_exprs = {
        "games": F.count("*"),
        "wins": F.count_if(is_played & F.col("won")),
        "games_left": F.count_if(~is_played),
    }
    latest_ratings_df = daily_ratings_df.groupBy(*TEAM_SEASON_KEY).agg(
        F.max_by("rating_after", "game_date").alias("rating")
    )
    teams_df = write_scratch_table(
        team_games_df.groupBy(*TEAM_SEASON_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .join(latest_ratings_df, TEAM_SEASON_KEY, "left")
        .join(groups_df.select(*TEAM_SEASON_KEY, "group_team"), TEAM_SEASON_KEY)
        .fillna({"rating": elo.INITIAL_RATING})
    )
    fixtures_df = write_scratch_table(
        _build_remaining_fixtures(team_games_df.filter(~is_played), teams_df)
    )

    win_probability = F.when(F.col("is_home"), F.col("home_chance")).otherwise(
        1 - F.col("home_chance")
    )
    return (
        teams_df.join(
            fixtures_df.groupBy(*TEAM_SEASON_KEY).agg(
                F.sum(win_probability).alias("wins_left")
            ),
            TEAM_SEASON_KEY,
            "left",
        )
        .join(
            _simulate_first_place_probabilities(teams_df, fixtures_df, num_simulations),
            TEAM_SEASON_KEY,
            "left",
        )
        .fillna(0.0, ["wins_left", "first_place_chance"])
        .withColumn("expected_wins", F.col("wins") + F.col("wins_left"))
        .select(
            *TEAM_SEASON_KEY,
            "wins",
            "games_left",
            "rating",
            "expected_wins",
            "first_place_chance",
        )
    )


def _build_remaining_fixtures(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per team and remaining game, with the home win probability and a per-game hash in ``draw``."""
    team_ratings_df = teams.select(*TEAM_SEASON_KEY, "rating")
    opponent_ratings_df = team_ratings_df.toDF("season", "opponent", "opponent_rating")
    home_rating_diff = F.when(F.col("is_home"), 1).otherwise(-1) * (
        F.col("rating") - F.col("opponent_rating")
    )
    return (
        team_games.join(team_ratings_df, TEAM_SEASON_KEY)
        .join(opponent_ratings_df, ["season", "opponent"])
        .withColumns(
            {
                "home_chance": elo.win_probability(home_rating_diff),
                "draw": F.xxhash64("game_id"),
            }
        )
        .select(*TEAM_SEASON_KEY, "opponent", "is_home", "home_chance", "draw")
    )


def _simulate_first_place_probabilities(
    teams: DataFrame, fixtures: DataFrame, num_simulations: int
) -> DataFrame:
    """Estimate each team's first-place probability by simulating the fixtures ``num_simulations`` times.

    Each outcome is derived from a hash of the game and simulation ID, so it does not depend on partitioning.
    """
    num_batches = F.least(
        F.ceil(F.count("*") * num_simulations / _TASK_COUNTS), F.lit(num_simulations)
    ).alias("shifts")
    batch_counts_df = disable_broadcast(
        prepare_skew_join_lookup(teams.groupBy(*_LEAGUE_KEYS).agg(num_batches))
    )
    standings_df = teams.join(batch_counts_df, _LEAGUE_KEYS).select(
        *_LEAGUE_KEYS, "shifts", "team", "games", "wins"
    )
    home_games_df = fixtures.filter("is_home").join(
        disable_broadcast(standings_df), TEAM_SEASON_KEY
    )
    home_games_df = home_games_df.select(
        *_LEAGUE_KEYS,
        "shifts",
        "team",
        "opponent",
        "home_chance",
        F.xxhash64("draw").alias("seed"),
    )
    return (
        standings_df.unionByName(home_games_df, allowMissingColumns=True)
        .withColumn("shift", F.explode(F.sequence(F.lit(1), "shifts")))
        .repartition(
            max(
                teams.count() // 4096,
                teams.sparkSession.sparkContext.defaultParallelism,
            ),
            *_LEAGUE_KEYS,
            "shift",
        )
        .groupBy(*_LEAGUE_KEYS, "shift")
        .applyInArrow(
            lambda league: _count_first_place_finishes(league, num_simulations),
            "season int, team string, firsts double",
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            (
                F.sum(F.col("firsts").cast("decimal(28, 15)")).cast("double")
                / num_simulations
            ).alias("first_place_chance")
        )
    )


def _count_first_place_finishes(league: pa.Table, num_simulations: int) -> pa.Table:
    """Count each team's first-place finishes in one simulation batch (``shift``). Rows with an opponent are fixtures."""
    teams = league.filter(league["opponent"].is_null())
    fixtures = league.filter(league["opponent"].is_valid())
    simulation_ids = np.arange(
        league["shift"][0].as_py(),
        num_simulations + 1,
        league["shifts"][0].as_py(),
        np.uint64,
    )
    home_indices, away_indices = (
        np.asarray(pc.index_in(fixtures[side], teams["team"]))
        for side in ("team", "opponent")
    )
    thresholds = np.ceil(np.asarray(fixtures["home_chance"]) * 2.0**53).astype(
        np.uint64
    )
    wins = np.repeat(
        np.asarray(teams["wins"]).astype(np.int32)[:, None], len(simulation_ids), axis=1
    )
    for home_idx, away_idx, seed, threshold in zip(
        home_indices,
        away_indices,
        np.asarray(fixtures["seed"]).view(np.uint64)[:, None],
        thresholds,
    ):
        home_wins = _generate_random_draws(seed, simulation_ids) < threshold
        wins[home_idx] += home_wins
        wins[away_idx] += ~home_wins
    win_rates = wins / np.asarray(teams["games"])[:, None]
    is_first = win_rates == win_rates.max(axis=0)
    return teams.select(TEAM_SEASON_KEY).append_column(
        "firsts", pa.array((is_first / is_first.sum(axis=0)).sum(axis=1))
    )


def _generate_random_draws(seed: np.ndarray, simulation_ids: np.ndarray) -> np.ndarray:
    """Return a game's random draw for each simulation: the top 53 bits of the seeded xxHash64 of the simulation ID."""
    bits = (simulation_ids * _PRIME_1) ^ (seed + _PRIME_5 + 4)
    bits = (bits << 23 | bits >> 41) * _PRIME_2 + _PRIME_3
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        bits ^= bits >> shift
        bits *= prime
    return (bits ^ bits >> 32) >> 11
