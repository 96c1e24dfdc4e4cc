"""Pareto-optimal lineups per season, trading off total salary against scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.views import PLAYER_SEASON_KEY
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.dedupe import deduplicate_by_key
from hoopledger.scratch import write_scratch_table

POSITIONS = ("PG", "SG", "SF", "PF", "C")


def find_pareto_optimal_lineups(paid_stints: DataFrame) -> DataFrame:
    """Return one lineup, with one player per position, for each point on a season's salary/scoring Pareto frontier.

    Every subset of a Pareto-optimal lineup is also Pareto-optimal, so positions are added one at a time and dominated
    partial lineups are pruned. Scoring is rounded to tenths of a point, which limits each season to a few hundred
    partial lineups regardless of the number of players.
    """
    eligible_stints = paid_stints.filter(
        F.col("position").isin(*POSITIONS) & all_not_null("ppg")
    )
    players = deduplicate_by_key(
        eligible_stints,
        PLAYER_SEASON_KEY,
        F.desc("games_played"),
        F.desc("ppg"),
        "position",
    ).selectExpr(
        "season",
        "position",
        "salary",
        "try_cast(ppg AS decimal(30, 1)) AS ppg",
        "array(player_name) AS names",
    )
    players = write_scratch_table(_get_pareto_frontier(players, "season", "position"))

    lineups, *remaining_position_dfs = (
        players.filter(F.col("position") == position) for position in POSITIONS
    )
    for candidates in remaining_position_dfs:
        extended_lineups = lineups.join(
            candidates.select("season", F.struct("*").alias("next")), "season"
        ).selectExpr(
            "season",
            "try_add(salary, next.salary) AS salary",
            "ppg + next.ppg AS ppg",
            "names || next.names AS names",
        )
        lineups = _get_pareto_frontier(extended_lineups, "season")
    name_exprs = [
        f"names[{index}] AS {position.lower()}_name"
        for index, position in enumerate(POSITIONS)
    ]
    return lineups.selectExpr(
        "season", "salary AS total_salary", "double(ppg) AS total_ppg", *name_exprs
    )


def _get_pareto_frontier(candidates: DataFrame, *group_keys: str) -> DataFrame:
    """Keep the cheapest row per group and ``ppg``, unless it is dominated by one that scores more and costs no more."""
    cheapest = deduplicate_by_key(
        candidates.filter(all_not_null("salary", "ppg")),
        [*group_keys, "ppg"],
        "salary",
        "names",
    )
    higher_ppg_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.desc("ppg"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_dominated = F.coalesce(
        F.min("salary").over(higher_ppg_window) <= F.col("salary"), F.lit(False)
    )
    return (
        cheapest.withColumn("beaten", is_dominated)
        .filter(~F.col("beaten"))
        .drop("beaten")
    )
