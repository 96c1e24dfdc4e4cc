"""Game-level career timelines: rolling form, scoring streaks and team changes.

Placeholder names can heavily skew ``player_name``, so careers are split into blocks instead of being processed in a
single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.ordered import OrderedBlocks

_GAME_ORDER = ("game_date", "game_id")


def _build_career_blocks(box_scores: DataFrame, *columns: str) -> OrderedBlocks:
    valid_rows = box_scores.filter(all_not_null("player_name", *_GAME_ORDER))
    return OrderedBlocks.cut(
        valid_rows.select("player_name", *_GAME_ORDER, *columns),
        ["player_name"],
        _GAME_ORDER,
    )


def compute_rolling_form(box_scores: DataFrame) -> DataFrame:
    """Compute 10-game rolling averages, cumulative points and a career-high flag for each player's dated games."""
    points = F.col("points")

    def build_rolling_columns(career_window: WindowSpec) -> dict[str, Column]:
        last_ten_window = career_window.rowsBetween(-9, Window.currentRow)
        return {
            "days_since_last": F.datediff(
                "game_date", F.lag("game_date").over(career_window)
            ),
            "points_last10": F.avg(points).over(last_ten_window),
            "minutes_last10": F.avg("minutes").over(last_ten_window),
        }

    career_blocks = (
        _build_career_blocks(box_scores, "points", "minutes")
        .with_neighbours(build_rolling_columns, before=9)
        .with_running(
            {"games_before": F.lit(1), "points_before": points},
            maxima_before={"best_before": points},
        )
    )
    return career_blocks.rows().select(
        "player_name",
        "game_id",
        "game_date",
        (F.col("games_before") + 1).alias("game_no"),
        points,
        "days_since_last",
        "points_last10",
        "minutes_last10",
        (F.col("points_before") + F.coalesce(points, F.lit(0))).alias("career_points"),
        F.coalesce(points > F.col("best_before"), points.isNotNull()).alias(
            "is_career_high"
        ),
    )


def find_scoring_streaks(
    box_scores: DataFrame, min_points: int = 20, min_games: int = 3
) -> DataFrame:
    """Find runs of at least ``min_games`` consecutive games with ``min_points`` or more, across teams and seasons."""
    is_hit = F.coalesce(F.col("points") >= min_points, F.lit(False))
    # Gaps and islands: games in the same streak share a running count of earlier games that missed the threshold.
    career_blocks = _build_career_blocks(box_scores, "points").with_running(
        {"misses_before": (~is_hit).cast("int")}
    )
    return (
        career_blocks.rows()
        .filter(is_hit)
        .groupBy("player_name", "misses_before")
        .agg(
            F.min(F.struct(*_GAME_ORDER))["game_id"].alias("first_game_id"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.count("*").alias("games"),
            F.sum("points").alias("total_points"),
        )
        .filter(F.col("games") >= min_games)
        .drop("misses_before")
    )


def build_team_history(box_scores: DataFrame) -> DataFrame:
    """Return each player's continuous spells with a team, plus the next team. Rejoining a team starts a new spell."""

    def build_team_change_columns(window: WindowSpec) -> dict[str, Column]:
        next_team = F.lead("team").over(window)
        changed = next_team != F.col("team")
        return {
            "next_team": F.when(changed, next_team),
            "next_date": F.when(changed, F.lead("game_date").over(window)),
        }

    career_blocks = (
        _build_career_blocks(box_scores.filter(all_not_null("team")), "team")
        .with_neighbours(build_team_change_columns, after=1)
        .with_running({"moves_before": F.col("next_team").isNotNull().cast("int")})
    )
    return (
        career_blocks.rows()
        .groupBy("player_name", (F.col("moves_before") + 1).alias("spell_no"), "team")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.count("*").alias("games"),
            F.max("next_team").alias("next_team"),
            F.max("next_date").alias("next_date"),
        )
    )
