"""Reports on salaries and team spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import lineups, pay, rosters, spending, teams, views
from hoopledger.plans import inputs
from hoopledger.plans.players import player_careers, player_season_averages
from hoopledger.plans.teams import team_game_totals
from hoopledger.sources.layouts import BOX_SCORES, PAYROLL, SALARIES
from hoopledger.sources.parquet import read_table
from hoopledger.workspace import Workspace


def player_stats_with_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stint's statistics to the player's salary, adding cost per point and points per game per million."""
    return views.join_stats_with_salary(
        player_season_averages(spark, data_dir), inputs.salaries(spark, data_dir)
    )


def value_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten stints by scoring per million dollars, among regular players."""
    return pay.get_value_leaders(player_stats_with_salary(spark, data_dir))


def prorated_stint_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate salaries across a traded player's stints by games played, for a fair cost per point."""
    return pay.prorate_salaries(
        player_season_averages(spark, data_dir), inputs.salaries(spark, data_dir)
    )


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the level, spread and inequality of inflation-adjusted salaries per season."""
    return pay.compute_salary_distribution(inputs.salaries(spark, data_dir))


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's salary changes between paid seasons, with cumulative earnings."""
    return pay.compute_salary_changes(inputs.salaries(spark, data_dir))


def pay_by_position_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pay and scoring by decade, position and age, including all subtotals."""
    return pay.aggregate_pay_by_position_and_age(
        inputs.read_paid_stints(spark, data_dir)
    )


def draft_class_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise careers and earnings per draft year and position."""
    roster = read_table(spark, data_dir, "player_roster")
    return pay.compute_draft_class_outcomes(
        roster, player_careers(spark, data_dir), inputs.salaries(spark, data_dir)
    )


def team_spending_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by cost per win within each season."""
    return pay.rank_spending_efficiency(_cost_of_wins(spark, data_dir))


def payroll_wins_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between payroll and winning for each season."""
    return pay.compute_payroll_wins_correlation(_cost_of_wins(spark, data_dir))


def payroll_vs_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported payroll with the team's salaries, and report the top earner's share."""
    return pay.compare_payroll_to_salaries(
        inputs.read_team_payrolls(spark, data_dir),
        prorated_stint_salaries(spark, data_dir),
    )


def pay_for_missed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portion of each team's salaries paid for games its players missed."""
    return rosters.compute_missed_game_pay(
        inputs.lines(spark, data_dir), inputs.salaries(spark, data_dir)
    )


def best_lineups_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-scoring five-player lineup, one player per position, for each season and budget."""
    return lineups.find_pareto_optimal_lineups(inputs.read_paid_stints(spark, data_dir))


def publish_spending(
    spark: SparkSession, processed_dir: str, team_directory: str, out_dir: str
) -> DataFrame:
    """From the cleaned datasets, store ``team_spending`` and ``payroll_wins_correlation``, and return the first."""
    layouts = (BOX_SCORES, SALARIES, PAYROLL)
    lines, salaries, payroll = (
        spark.read.parquet(f"{processed_dir}/{layout.dataset}") for layout in layouts
    )
    team_records = teams.team_records(teams.aggregate_team_games(lines))
    prorated = pay.prorate_salaries(views.season_averages(lines), salaries)
    workspace = Workspace(spark, out_dir)
    team_lookup = spark.read.parquet(team_directory)
    team_spending = workspace.write(
        spending.compute_team_spending(payroll, team_lookup, team_records, prorated),
        "team_spending",
    )
    workspace.write(
        pay.compute_payroll_wins_correlation(team_spending), "payroll_wins_correlation"
    )
    return team_spending


def _cost_of_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    team_records = teams.team_records(team_game_totals(spark, data_dir))
    return pay.compute_cost_per_win(
        inputs.read_team_payrolls(spark, data_dir), team_records
    )
