"""Streaming jobs that maintain cleaned box-score lines, league trends and game results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning, teams, views
from hoopledger.sources.layouts import BOX_SCORES, ROW_INDEX
from hoopledger.sources.stored_table import StoredTable
from hoopledger.streaming.feeds import BOX_SCORE_FEED, run_stream
from hoopledger.streaming.trends import RunningTrends
from hoopledger.streaming.upkeep import RecomputedSummary, Summary, merge_batch
from hoopledger.workspace import Workspace


def stream_clean_box_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of cleaned lines, keeping the first in the export regardless of arrival order."""
    columns = _create_empty_lines(spark).columns
    return (
        _upsert_lines_from_feed(
            Workspace(spark, out_dir), data_dir, "live_box_scores", columns, every
        )
        .read()
        .select(*columns)
    )


def stream_league_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain league trends incrementally, adding each batch's new lines and subtracting those they replace."""
    workspace = Workspace(spark, out_dir)
    trends = RunningTrends.open(
        workspace, "live_league_trends", _create_empty_lines(spark)
    )
    _upsert_lines_from_feed(
        workspace,
        data_dir,
        "league_trend_lines",
        views.LEAGUE_TREND_INPUTS,
        every,
        trends,
    )
    return trends.read()


def stream_game_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of game results, pairing the two teams' box scores however far apart they arrive."""

    def build_game_results(lines_df: DataFrame) -> DataFrame:
        return teams.pair_team_games(teams.aggregate_team_games(lines_df))

    workspace = Workspace(spark, out_dir)
    games_table = workspace.table(
        "live_games", build_game_results(_create_empty_lines(spark)), ["game_id"]
    )
    _upsert_lines_from_feed(
        workspace,
        data_dir,
        "game_lines",
        teams.LINE_COLUMNS,
        every,
        RecomputedSummary(games_table, build_game_results),
    )
    return games_table.read().select(
        "game_id",
        "sides",
        "status",
        "home_team",
        "away_team",
        "home_points",
        "away_points",
    )


def _create_empty_lines(spark: SparkSession) -> DataFrame:
    return cleaning.clean(BOX_SCORE_FEED.no_rows(spark), BOX_SCORES)


def _upsert_lines_from_feed(
    workspace: Workspace,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    every: str | None,
    summary: Summary | None = None,
) -> StoredTable:
    """Upsert deduplicated lines from the box-score feed into the table ``name``, keeping ``summary`` in sync."""

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        return cleaning.clean_with_row_index(batch_df, BOX_SCORES).select(
            *dict.fromkeys([*columns, *BOX_SCORES.key, ROW_INDEX])
        )

    lines_table = workspace.table(
        name, clean_batch(BOX_SCORE_FEED.no_rows(workspace.spark)), BOX_SCORES.key
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        merge_batch(
            lines_table, clean_batch(batch_df), F.bitwise_not(ROW_INDEX), summary
        )

    run_stream(
        BOX_SCORE_FEED.read(workspace.spark, data_dir),
        "append",
        upsert_batch,
        workspace,
        name,
        every,
    )
    return lines_table
