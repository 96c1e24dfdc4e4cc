"""Roster continuity and salary paid for missed games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.views import PLAYER_SEASON_KEY, STINT_KEY, TEAM_SEASON_KEY
from hoopledger.functions.measures import safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.scratch import write_scratch_table


def compute_roster_continuity(box_scores: DataFrame) -> DataFrame:
    """Count each team's returning players from the previous season and compute their share of its minutes.

    A team-season is omitted if the team has no data for the previous season.
    """

    def has_previous_season(*partition_cols: str) -> Column:
        # The input has one row per key and season, so the number of seasons bounds each window partition.
        previous_season = F.lag("season").over(
            Window.partitionBy(*partition_cols).orderBy("season")
        )
        return previous_season.cast("bigint") + 1 == F.col("season")

    returning_minutes = F.sum(F.when(F.col("returning"), F.col("minutes")).otherwise(0))
    return (
        box_scores.filter(all_not_null(*STINT_KEY))
        .groupBy(*STINT_KEY)
        .agg(F.sum("minutes").alias("minutes"))
        .withColumn("returning", has_previous_season("player_name", "team"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("players"),
            F.count_if("returning").alias("returning_players"),
            safe_divide(returning_minutes, F.sum("minutes")).alias(
                "returning_minutes_share"
            ),
        )
        .withColumn("comparable", has_previous_season("team"))
        .filter("comparable")
        .drop("comparable")
    )


def compute_missed_game_pay(box_scores: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute the salary paid for missed games (``idle_salary``) per season and team.

    A traded player's salary is prorated across teams by games played. For each team, missed games are its games minus
    the player's games for all teams, floored at zero. Salaries with no matching box score, including misspelled names,
    count as fully idle and are grouped under a null team, so each season's rows sum to its total positive salaries.
    """
    appearances = write_scratch_table(
        box_scores.filter(all_not_null(*TEAM_SEASON_KEY, "game_id")).select(
            *STINT_KEY, "game_id"
        )
    )
    team_games = appearances.groupBy(*TEAM_SEASON_KEY).agg(
        F.count_distinct("game_id").alias("team_games")
    )
    stint_games = appearances.groupBy(*STINT_KEY).agg(F.count("*").alias("games"))
    season_games = appearances.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count("*").alias("season_games")
    )

    stint_share = F.coalesce(F.col("games") / F.col("season_games"), F.lit(1.0))
    missed_games = F.greatest(F.col("team_games") - F.col("season_games"), F.lit(0))
    stint_salary = F.col("salary") * stint_share
    return (
        salaries.filter(F.col("salary") > 0)
        .join(
            stint_games.join(prepare_skew_join_lookup(season_games), PLAYER_SEASON_KEY),
            PLAYER_SEASON_KEY,
            "left",
        )
        .join(prepare_skew_join_lookup(team_games), TEAM_SEASON_KEY, "left")
        .groupBy(*TEAM_SEASON_KEY, "team_games")
        .agg(
            F.count("*").alias("paid_players"),
            F.sum(F.when(all_not_null("team"), missed_games * stint_share)).alias(
                "missed_games"
            ),
            F.sum(stint_salary).alias("salary_total"),
            F.sum(
                stint_salary
                * F.coalesce(missed_games / F.col("team_games"), F.lit(1.0))
            ).alias("idle_salary"),
        )
        .withColumn("idle_share", F.col("idle_salary") / F.col("salary_total"))
    )
