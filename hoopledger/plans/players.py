"""Player report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import efficiency, players, ratings, teams, timelines, views
from hoopledger.models import forecasts, similarity, unrecorded
from hoopledger.plans import inputs
from hoopledger.scratch import write_scratch_table


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game averages and totals by player, season and team."""
    return views.season_averages(inputs.lines(spark, data_dir))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career span, totals and averages for players with at least 50 games."""
    return views.compute_career_stats(inputs.lines(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's season across teams and derive shooting and scoring rates from the totals."""
    return players.compute_season_totals(inputs.lines(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in points, rebounds, assists, steals and blocks per game."""
    return players.get_season_leaders(inputs.lines(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home and away splits by player and season."""
    return players.compute_home_away_splits(inputs.lines(spark, data_dir))


def era_adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize scoring against the same season's regular players to allow comparison across eras."""
    return players.compute_era_adjusted_scoring(inputs.lines(spark, data_dir))


def player_usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stint's usage rate and output per play to distinguish volume from efficiency."""
    return efficiency.compute_usage_rates(inputs.lines(spark, data_dir))


def best_single_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten single-game performances by overall contribution."""
    return efficiency.get_top_games(inputs.lines(spark, data_dir))


def aging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-player changes in scoring and minutes between consecutive ages."""
    return players.compute_aging_curve(inputs.stats(spark, data_dir))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record of each pair of teammates with at least 50 games together."""
    return players.compute_teammate_pair_records(inputs.lines(spark, data_dir))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling ten-game form, cumulative career points and career highs as of each game."""
    return timelines.compute_rolling_form(inputs.lines(spark, data_dir))


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive games with at least 20 points."""
    return timelines.find_scoring_streaks(inputs.lines(spark, data_dir))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's chronological team history, including trades and returns to former teams."""
    return timelines.build_team_history(inputs.lines(spark, data_dir))


def adjusted_player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's impact on point margin per 48 minutes, adjusted for teammates and opponents."""
    box_scores_df = write_scratch_table(
        inputs.lines(spark, data_dir).select("player_name", *teams.LINE_COLUMNS)
    )
    return ratings.compute_player_impact(
        box_scores_df, teams.get_game_results(teams.aggregate_team_games(box_scores_df))
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players' stints into six archetypes by per-minute production."""
    return similarity.cluster_archetypes(inputs.stats(spark, data_dir))


def next_season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-season points per game for each regular player, from 2015 onward."""
    return forecasts.forecast_next_season_scoring(inputs.lines(spark, data_dir))


def estimate_unrecorded_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the box score stats missing from early seasons: offensive rebounds, steals, blocks and turnovers."""
    return unrecorded.impute_unrecorded_stats(inputs.lines(spark, data_dir))
