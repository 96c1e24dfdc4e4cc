"""Team spending report that joins payrolls to wins and salaries, retaining unmatched payrolls and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics import pay
from hoopledger.analytics.views import TEAM_SEASON_KEY
from hoopledger.functions.measures import safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.dedupe import deduplicate_by_key


def get_highest_payrolls(payroll: DataFrame, team_lookup: DataFrame) -> DataFrame:
    """Return the highest payroll and row count per season and team. Each unmapped name gets a row with a null team."""
    # Pre-aggregate by name and season, so that a heavily duplicated name cannot skew the join or the window.
    payroll_by_name = (
        payroll.filter(all_not_null("season"))
        .groupBy("season", "team_name")
        .agg(
            F.count("*").alias("payroll_rows"),
            F.max(F.struct("payroll_inflation_adj", "payroll")).alias("amounts"),
        )
    )
    dedupe_key = [*TEAM_SEASON_KEY, "unknown_name"]
    with_team = (
        payroll_by_name.join(
            team_lookup.select("team_name", "team"), "team_name", "left"
        )
        .withColumn("unknown_name", F.when(F.col("team").isNull(), F.col("team_name")))
        .withColumn(
            "payroll_rows", F.sum("payroll_rows").over(Window.partitionBy(*dedupe_key))
        )
    )
    deduped = deduplicate_by_key(with_team, dedupe_key, F.desc("amounts"), "team_name")
    return deduped.select(*TEAM_SEASON_KEY, "team_name", "payroll_rows", "amounts.*")


def compute_team_spending(
    payroll: DataFrame,
    team_lookup: DataFrame,
    team_records: DataFrame,
    prorated_salaries: DataFrame,
) -> DataFrame:
    """Compute each team's cost per win and the share of its payroll covered by player salaries.

    ``status`` is ``matched``, ``unmapped`` (unknown team name), ``no_payroll`` (missing payroll amount) or
    ``no_games`` (missing team record).
    """
    salary_totals = (
        prorated_salaries.filter(F.col("salary") > 0)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("stint_salary").alias("salary_total"))
    )
    payroll_amount = F.col("payroll")
    status = (
        F.when(F.col("team").isNull(), "unmapped")
        .when(payroll_amount.isNull(), "no_payroll")
        .when(F.col("wins").isNull(), "no_games")
        .otherwise("matched")
    )
    teams = (
        get_highest_payrolls(payroll, team_lookup)
        .join(team_records, TEAM_SEASON_KEY, "full")
        .select(
            *(*TEAM_SEASON_KEY, "team_name", status.alias("status")),
            F.coalesce("payroll_rows", F.lit(0)).alias("payroll_rows"),
            *("payroll", "payroll_inflation_adj", "wins", "win_pct"),
            F.when(
                payroll_amount > 0, safe_divide(payroll_amount, F.col("wins"))
            ).alias("cost_per_win"),
        )
    )
    ranked = pay.rank_spending_efficiency(teams).join(
        salary_totals, TEAM_SEASON_KEY, "left"
    )
    return ranked.withColumn(
        "covered_share", safe_divide(F.col("salary_total"), payroll_amount)
    )
