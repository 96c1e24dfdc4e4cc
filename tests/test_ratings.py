"""Tests comparing team and player ratings with reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from hoopledger.analytics import elo, ratings
from hoopledger.plans import inputs, players, teams
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.frames import create_local_df
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def games(spark, odd_dir):
    return teams.game_results(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def two_leagues(spark):
    """Return games for a season with a double-header, a missing result and two teams that never play the other three."""
    first_date = date(2019, 11, 1)
    second_date = date(2019, 11, 3)
    results = [
        ("1", 2019, first_date, "A", "B", 10, True),
        ("2", 2019, first_date, "C", "A", -4, False),
        ("3", 2019, second_date, "B", "C", 7, True),
        ("4", 2019, second_date, "A", "C", 0, False),
        ("5", 2019, None, "A", "B", 3, None),
        ("6", 2019, first_date, "X", "Y", 20, True),
        ("7", 2020, first_date, "A", "X", -1, False),
        ("8", None, first_date, "A", "X", 50, True),
    ]
    base_schema = "game_id string, season int, game_date date, home_team string, away_team string, margin long"
    return create_local_df(spark, results, f"{base_schema}, home_won boolean")


def ridge(weights: pd.DataFrame, margins: pd.Series, penalty: float) -> dict:
    """Fit a ridge regression on one row of weights per game and return 100 plus each column's coefficient."""
    matrix = weights.fillna(0).to_numpy(float)
    solution = np.linalg.solve(
        matrix.T @ matrix + penalty * np.eye(matrix.shape[1]),
        matrix.T @ margins[weights.index],
    )
    return dict(zip(weights.columns, (100 + solution).tolist()))


def expected_strengths(games) -> list[tuple]:
    expected = []
    for season in {game.season for game in games} - {None}:
        season_games = [game for game in games if game.season == season]
        weights = pd.DataFrame(
            [{game.home_team: 1, game.away_team: -1} for game in season_games]
        )
        rating = ridge(
            weights, pd.Series([game.margin for game in season_games]), penalty=1
        )
        for team in rating:
            matchups = [
                (game.away_team, game.margin)
                for game in season_games
                if game.home_team == team
            ]
            matchups += [
                (game.home_team, -game.margin)
                for game in season_games
                if game.away_team == team
            ]
            schedule_strength = sum(rating[opponent] for opponent, _ in matchups) / len(
                matchups
            )
            expected.append(
                (
                    season,
                    team,
                    len(matchups),
                    sum(margin for _, margin in matchups),
                    rating[team],
                    schedule_strength,
                )
            )
    return expected


def expected_elo(games) -> list[tuple]:
    def game_day_key(game):
        return game.season, game.game_date

    rating, expected = defaultdict(lambda: 1500.0), []
    valid_games = [
        game for game in games if None not in (*game_day_key(game), game.home_won)
    ]
    for (season, day), daily_games in groupby(
        sorted(valid_games, key=game_day_key), game_day_key
    ):
        rating_deltas, games_played = Counter(), Counter()
        for game in daily_games:
            rating_diff = (
                rating[season, game.home_team] - rating[season, game.away_team]
            )
            delta = 20 * (game.home_won - 1 / (1 + 10 ** (-rating_diff / 400)))
            rating_deltas.update({game.home_team: delta, game.away_team: -delta})
            games_played.update([game.home_team, game.away_team])
        for team, delta in rating_deltas.items():
            expected.append(
                (
                    season,
                    team,
                    day,
                    games_played[team],
                    rating[season, team],
                    rating[season, team] + delta,
                )
            )
            rating[season, team] += delta
    return expected


def test_team_strength(spark, odd_dir, games):
    assert_same_rows(
        collect_rows(teams.team_strength_ratings(spark, odd_dir)),
        expected_strengths(games),
        tolerance=1e-5,
    )


def test_team_strength_with_disconnected_leagues(two_leagues):
    strength_df = ratings.compute_team_strength(two_leagues)
    assert_same_rows(
        collect_rows(strength_df),
        expected_strengths(two_leagues.collect()),
        tolerance=1e-5,
    )


def test_elo(spark, odd_dir, games):
    assert_same_rows(
        collect_rows(teams.team_elo_ratings(spark, odd_dir)), expected_elo(games)
    )


def test_elo_with_a_double_header(two_leagues):
    assert_same_rows(
        collect_rows(elo.compute_elo_ratings(two_leagues)),
        expected_elo(two_leagues.collect()),
    )


def test_team_strength_and_elo_with_skewed_seasons(spark, two_leagues):
    rng, results = random.Random(1), []
    for game_id in range(900):
        season = 2000 if game_id % 3 == 0 else 2001 + game_id % 20
        margin = rng.randint(-20, 20)
        game_date = date(season, 12, rng.randint(1, 31))
        results.append(
            (
                str(game_id),
                season,
                game_date,
                *rng.sample("ABCDEFGHIJKL", 2),
                margin,
                margin > 0,
            )
        )
    games_df = create_local_df(spark, results, two_leagues.schema)
    assert_same_rows(
        collect_rows(ratings.compute_team_strength(games_df)),
        expected_strengths(games_df.collect()),
        tolerance=1e-5,
    )
    assert_same_rows(
        collect_rows(elo.compute_elo_ratings(games_df)),
        expected_elo(games_df.collect()),
    )


def test_solver_iteration_does_not_shuffle_cached_terms(
    spark, two_leagues, monkeypatch
):
    def capture_solver_plan(df):
        if "gradient_image" in df.columns:
            raise InterruptedError(df._jdf.queryExecution().executedPlan().toString())
        return write_scratch_table(df)

    monkeypatch.setattr(
        "hoopledger.operators.ridge.write_scratch_table", capture_solver_plan
    )
    with pytest.raises(InterruptedError) as exc_info:
        ratings.compute_team_strength(two_leagues)
    plan_nodes = re.findall(r"- (\w+)", str(exc_info.value))
    assert (
        " ".join(node for node in plan_nodes if node != "Filter").count(
            "ShuffledHashJoin InMemoryTableScan"
        )
        == 2
    )


def test_player_impact(spark, odd_dir, games):
    results = pd.DataFrame([game.asDict() for game in games]).set_index("game_id")
    lines = (
        inputs.lines(spark, odd_dir)
        .select("game_id", "player_name", "team", "minutes")
        .toPandas()
        .dropna()
    )
    lines = lines.join(results, "game_id", how="inner")
    lines["weight"] = lines["minutes"] / np.where(
        lines["team"] == lines["home_team"], 48, -48
    )
    expected = []
    for season, season_lines in lines.groupby("season"):
        weights = season_lines.pivot(
            index="game_id", columns="player_name", values="weight"
        )
        impact = ridge(weights, results["margin"], penalty=10)
        for name, minutes in season_lines.groupby("player_name")["minutes"]:
            expected.append(
                (int(season), name, len(minutes), float(minutes.sum()), impact[name])
            )
    assert_same_rows(
        collect_rows(players.adjusted_player_impact(spark, odd_dir)),
        expected,
        tolerance=1e-5,
    )
