"""Extracts for a five-page dashboard, ready for any reporting tool that reads Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import pay, players, spending, teams, views
from hoopledger.models import explain, salary
from hoopledger.plans.cleaning import store_cleaned
from hoopledger.plans.salary_models import SalaryModels
from hoopledger.scratch import write_scratch_table
from hoopledger.session import run_concurrently
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import BOX_SCORES, PAYROLL, SALARIES
from hoopledger.sources.parquet import read_table
from hoopledger.workspace import Workspace


def dashboard_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard tables for the league, players, value for money, team spending and predicted pay.

    Each is written to ``dashboard/<page>/<table_name>``. The result lists the tables with their row and column counts.
    """
    workspace = Workspace(spark, out_dir)

    def publish(build_extracts) -> list[tuple]:
        extracts = build_extracts(workspace, data_dir)

        def write(extract_key: tuple[str, str]) -> tuple:
            written = workspace.write(
                extracts[extract_key], "/".join(("dashboard", *extract_key))
            )
            return *extract_key, written.count(), len(written.columns)

        return run_concurrently(spark, write, extracts)

    descriptive, predictive = run_concurrently(
        spark, publish, (_descriptive_extracts, _predictive_extracts)
    )
    return create_local_df(
        spark,
        descriptive + predictive,
        "page string, table_name string, row_count bigint, column_count int",
    )


def _descriptive_extracts(
    workspace: Workspace, data_dir: str
) -> dict[tuple[str, str], DataFrame]:
    lines, salaries, payroll = run_concurrently(
        workspace.spark,
        lambda layout: store_cleaned(workspace, data_dir, layout),
        (BOX_SCORES, SALARIES, PAYROLL),
    )
    # Materialise these three results: each feeds several tables, which would otherwise repeat the shuffles.
    summaries = views.season_averages(lines), teams.team_records(
        teams.aggregate_team_games(lines)
    )
    averages, team_records = run_concurrently(
        workspace.spark, write_scratch_table, summaries
    )
    stats_with_salary = write_scratch_table(
        views.join_stats_with_salary(averages, salaries)
    )
    team_lookup = read_table(workspace.spark, data_dir, "team_directory")
    team_spending = spending.compute_team_spending(
        payroll, team_lookup, team_records, pay.prorate_salaries(averages, salaries)
    )
    return {
        ("league", "trends"): views.league_trends(lines),
        ("league", "leaders"): players.get_season_leaders(lines),
        ("players", "season_averages"): averages,
        ("players", "careers"): views.compute_career_stats(lines),
        ("value", "stats_with_salary"): stats_with_salary,
        ("value", "leaders"): pay.get_value_leaders(stats_with_salary),
        ("spending", "team_spending"): team_spending,
        ("spending", "team_records"): team_records,
        ("spending", "salary_distribution"): pay.compute_salary_distribution(salaries),
    }


def _predictive_extracts(
    workspace: Workspace, data_dir: str
) -> dict[tuple[str, str], DataFrame]:
    model_store = SalaryModels(workspace.spark, data_dir, workspace.root)
    models = model_store.get_all(salary.LINEAR_MODEL_NAME, salary.BOOSTED_MODEL_NAME)
    predictions = salary.predictions(
        model_store.rows, models[salary.BOOSTED_MODEL_NAME]
    )
    return {
        ("predicted_pay", "predictions"): predictions,
        ("predicted_pay", "rankings"): salary.build_combined_rankings(predictions),
        ("predicted_pay", "model_metrics"): salary.evaluate(model_store.rows, models),
        ("predicted_pay", "linear_weights"): explain.linear_weights(
            workspace.spark, models[salary.LINEAR_MODEL_NAME]
        ),
    }
