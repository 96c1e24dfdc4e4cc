"""Team Elo ratings over the course of a season.

Elo updates are sequential: each day's changes depend on the ratings from all earlier days. However, only teams
connected by games (a league) can affect each other, so the data is partitioned by season and league. Each league is
streamed in date order, with only its teams' ratings held in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.ratings import assign_leagues
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.joins import disable_broadcast
from hoopledger.scratch import write_scratch_table

INITIAL_RATING = 1500.0
# Maximum rating change per game, and the rating difference that gives 10:1 odds of winning.
K_FACTOR = 20.0
ELO_SCALE = 400.0

_BATCH_ROWS = 10_000
_MATCHUP_KEY = ["season", "game_date", "home_team", "away_team"]


def filter_rated_games(games: DataFrame) -> DataFrame:
    """Return the games eligible for rating: those with a non-null season, date and result."""
    return games.filter(all_not_null("season", "game_date", "home_won"))


def win_probability(rating_diff: Column) -> Column:
    """Return the win probability of a team rated ``rating_diff`` points above its opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's rating before and after every day it played. All games on a day use start-of-day ratings."""
    aggregations = F.count("*").alias("games"), F.count_if("home_won").alias(
        "home_wins"
    )
    matchups = write_scratch_table(
        filter_rated_games(games).groupBy(*_MATCHUP_KEY).agg(*aggregations)
    )
    home_team_leagues = assign_leagues(matchups).withColumnRenamed("team", "home_team")
    return (
        matchups.join(disable_broadcast(home_team_leagues), ["season", "home_team"])
        .selectExpr(
            "season",
            "league",
            "unix_date(game_date) AS day",
            "home_team",
            "away_team",
            "games",
            "home_wins",
        )
        .repartition("season", "league")
        .sortWithinPartitions("season", "league", "day", "home_team", "away_team")
        .mapInArrow(
            _compute_rating_batches,
            "season long, team string, day long, games long, rating_before double, rating_after double",
        )
        .withColumns(
            {
                "season": F.col("season").cast("int"),
                "game_date": F.expr("date_from_unix_date(int(day))"),
            }
        )
        .select("season", "team", "game_date", "games", "rating_before", "rating_after")
    )


def _compute_rating_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    column_batches = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
        for batch in batches
    )
    daily_ratings = _iter_daily_ratings(
        matchup for batch in column_batches for matchup in zip(*batch)
    )
    column_names = ["season", "team", "day", "games", "rating_before", "rating_after"]
    while rows := list(islice(daily_ratings, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], names=column_names
        )


def _iter_daily_ratings(matchups: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one rating row per team and day. ``matchups`` must be sorted by season, league and day."""
    for (season, _), league_matchups in groupby(matchups, itemgetter(0, 1)):
        ratings = defaultdict(lambda: INITIAL_RATING)
        for day, daily_matchups in groupby(league_matchups, itemgetter(2)):
            rating_deltas = defaultdict(float)
            games_played = defaultdict(int)
            for *_, home, away, games, home_wins in daily_matchups:
                # Cap the exponent to avoid overflow; the win probability is effectively zero at that point.
                odds_against = 10.0 ** min(
                    (ratings[away] - ratings[home]) / ELO_SCALE, 300
                )
                delta = K_FACTOR * (home_wins - games / (1 + odds_against))
                for team, team_delta in ((home, delta), (away, -delta)):
                    rating_deltas[team] += team_delta
                    games_played[team] += games
            for team, delta in rating_deltas.items():
                yield season, team, day, games_played[team], ratings[team], ratings[
                    team
                ] + delta
                ratings[team] += delta
