"""Game and team report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import efficiency, elo, ratings, rosters, teams
from hoopledger.models import forecasts, outlook
from hoopledger.plans import inputs


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player box scores to one row per team and game, including the game result."""
    return teams.aggregate_team_games(inputs.lines(spark, data_dir))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, score and winner of each game that has box scores for both teams."""
    return teams.get_game_results(team_game_totals(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, losses and scoring per team, ranked within each season."""
    return teams.compute_standings(
        teams.team_records(team_game_totals(spark, data_dir))
    )


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each season's matchup graph. Ratings are comparable only within a component."""
    return ratings.find_connected_teams(game_results(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's season by point margin, adjusted for strength of schedule."""
    return ratings.compute_team_strength(game_results(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating before and after each of its game days."""
    return elo.compute_elo_ratings(game_results(spark, data_dir))


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's wins and probability of finishing first in its league, as of calendar year-end."""
    return outlook.forecast_season_outlook(game_results(spark, data_dir))


def game_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each game from 2015 onward, using only data from earlier dates."""
    return forecasts.predict_home_win_probabilities(game_results(spark, data_dir))


def team_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team pace, points per 100 possessions and four factors (shooting, turnovers, rebounds, free throws)."""
    return efficiency.compute_four_factors(inputs.lines(spark, data_dir))


def team_expected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's expected wins from point totals to distinguish effective spending from luck."""
    return teams.compute_expected_wins(game_results(spark, data_dir))


def rest_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by decade and number of rest days (zero, one, two or more)."""
    return teams.compute_rest_effects(team_game_totals(spark, data_dir))


def roster_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each team's playing time that went to players returning from the previous season."""
    return rosters.compute_roster_continuity(inputs.lines(spark, data_dir))
