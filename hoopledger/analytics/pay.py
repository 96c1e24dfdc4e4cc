"""Player salary, team payroll and spending efficiency metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.views import (
    PLAYER_SEASON_KEY,
    REGULAR_MIN_GAMES,
    REGULAR_MIN_MINUTES,
    STINT_KEY,
    TEAM_SEASON_KEY,
)
from hoopledger.functions.measures import decade, safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.dedupe import deduplicate_by_key
from hoopledger.operators.joins import prepare_skew_join_lookup, null_safe_join
from hoopledger.operators.ranking import (
    compute_distribution,
    gini,
    quantile,
    filter_top_ranks,
    with_mean_rank,
    with_rank,
)
from hoopledger.scratch import materialize
from hoopledger.sources.layouts import ROW_INDEX

MIN_TEAMS_TO_CORRELATE = 3


def get_team_payrolls(indexed_payroll: DataFrame, team_lookup: DataFrame) -> DataFrame:
    """Deduplicate payrolls by season and team code, keeping the first row and dropping unmapped team names."""
    # Deduplicate by name and season first, so that a heavily duplicated name cannot skew the join.
    deduped = deduplicate_by_key(
        indexed_payroll.filter(all_not_null("season")),
        ["team_name", "season"],
        ROW_INDEX,
    )
    return deduplicate_by_key(
        deduped.join(team_lookup, "team_name"), TEAM_SEASON_KEY, ROW_INDEX
    ).drop(ROW_INDEX)


def compute_cost_per_win(payrolls: DataFrame, team_records: DataFrame) -> DataFrame:
    """Compute nominal and inflation-adjusted payroll per win; null unless both the amount and wins are positive."""

    def per_win(amount_col: str) -> Column:
        return F.when(
            F.col(amount_col) > 0, safe_divide(F.col(amount_col), F.col("wins"))
        )

    return payrolls.join(team_records, TEAM_SEASON_KEY).select(
        *TEAM_SEASON_KEY,
        "team_name",
        "payroll",
        "payroll_inflation_adj",
        "wins",
        "win_pct",
        per_win("payroll").alias("cost_per_win"),
        per_win("payroll_inflation_adj").alias("adj_cost_per_win"),
    )


def rank_spending_efficiency(costs: DataFrame) -> DataFrame:
    """Rank the output of :func:`compute_cost_per_win` within each season by ascending cost per win."""
    return with_rank(
        costs, ["season"], "cost_per_win", "efficiency_rank", highest_first=False
    )


def compute_payroll_wins_correlation(costs: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and the regression slope of win percentage on payroll, per season."""
    teams = costs.filter((F.col("payroll") > 0) & all_not_null("win_pct")).select(
        *TEAM_SEASON_KEY, "payroll", "win_pct"
    )
    for measure in ("payroll", "win_pct"):
        teams = with_mean_rank(teams, ["season"], measure, f"{measure}_rank")

    def can_correlate(column: str) -> Column:
        return (F.count("*") >= MIN_TEAMS_TO_CORRELATE) & (
            F.min(column) < F.max(column)
        )

    def correlation(x: str, y: str) -> Column:
        return F.when(
            can_correlate(x) & can_correlate(y),
            safe_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
        )

    slope = safe_divide(F.covar_pop("payroll", "win_pct") * 1e6, F.var_pop("payroll"))
    return teams.groupBy("season").agg(
        F.count("*").alias("teams"),
        correlation("payroll", "win_pct").alias("pearson"),
        correlation("payroll_rank", "win_pct_rank").alias("spearman"),
        F.when(can_correlate("payroll"), slope).alias("win_pct_per_million"),
    )


def prorate_salaries(averages: DataFrame, salaries: DataFrame) -> DataFrame:
    """Prorate each salary across the player's stints in that season by games played."""
    with_salary = averages.join(prepare_skew_join_lookup(salaries), PLAYER_SEASON_KEY)
    stints = materialize(
        with_salary.select(*STINT_KEY, "games_played", "total_points", "salary")
    )
    season_totals = stints.groupBy(*PLAYER_SEASON_KEY).agg(
        F.sum("games_played").alias("season_games")
    )
    stint_salary = (
        F.col("salary").cast("double") * F.col("games_played") / F.col("season_games")
    )
    return stints.join(
        prepare_skew_join_lookup(season_totals), PLAYER_SEASON_KEY
    ).select(
        *STINT_KEY,
        "games_played",
        "season_games",
        "total_points",
        "salary",
        stint_salary.alias("stint_salary"),
        safe_divide(stint_salary, F.col("total_points")).alias("cost_per_point"),
    )


def compare_payroll_to_salaries(
    payrolls: DataFrame, prorated_salaries: DataFrame
) -> DataFrame:
    """Compute the share of each reported payroll covered by prorated salaries, and the top earner's salary share."""
    salary_totals = (
        prorated_salaries.filter((F.col("salary") > 0) & all_not_null("team"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("paid_players"),
            F.sum("stint_salary").alias("salary_total"),
            safe_divide(F.max("stint_salary"), F.sum("stint_salary")).alias(
                "top_share"
            ),
        )
    )
    return (
        payrolls.select(*TEAM_SEASON_KEY, "payroll")
        .join(salary_totals, TEAM_SEASON_KEY, "full")
        .fillna({"paid_players": 0})
        .withColumn(
            "covered_share", safe_divide(F.col("salary_total"), F.col("payroll"))
        )
    )


def compute_salary_distribution(salaries: DataFrame) -> DataFrame:
    """Summarize positive inflation-adjusted salaries per season, with exact percentiles and the Gini coefficient."""
    amounts = salaries.select("season", F.col("salary_inflation_adj").alias("amount"))
    positive_amounts = amounts.filter(all_not_null("season") & (F.col("amount") > 0))
    total = F.sum(F.col("amount").cast("decimal(20,0)") * F.col("ties"))
    return (
        compute_distribution(positive_amounts, ["season"], "amount")
        .groupBy("season")
        .agg(
            F.sum("ties").alias("players"),
            total.try_cast("bigint").alias("total_salary"),
            (total.cast("double") / F.sum("ties")).alias("mean_salary"),
            quantile("amount", 0.1).alias("p10"),
            quantile("amount", 0.5).alias("median"),
            quantile("amount", 0.9).alias("p90"),
            F.max("amount").alias("max_salary"),
            gini("amount").alias("gini"),
        )
    )


def compute_salary_changes(salaries: DataFrame) -> DataFrame:
    """Compute nominal and real changes from each player's previous salary, along with cumulative earnings."""
    # Cleaned salaries have one row per player and season, so the number of seasons bounds each window partition.
    career_window = Window.partitionBy("player_name").orderBy("season")
    real_salary = F.col("salary_inflation_adj")
    return salaries.filter(all_not_null("player_name", "season")).select(
        "player_name",
        "season",
        "salary",
        F.lag("season").over(career_window).alias("previous_season"),
        F.lag("salary").over(career_window).alias("previous_salary"),
        F.try_subtract("salary", F.lag("salary").over(career_window)).alias(
            "raise_amount"
        ),
        F.when(
            real_salary > 0,
            safe_divide(real_salary, F.lag(real_salary).over(career_window)),
        ).alias("real_ratio"),
        F.try_sum("salary").over(career_window).alias("earnings_to_date"),
    )


def get_value_leaders(stints_with_salary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's top qualifying stints by points per game per million dollars, including ties."""
    is_regular = (F.col("games_played") >= REGULAR_MIN_GAMES) & (
        F.col("mpg") >= REGULAR_MIN_MINUTES
    )
    qualified = stints_with_salary.filter(is_regular & all_not_null("ppg_per_million"))
    value_metrics = qualified.select(*STINT_KEY, "ppg", "salary", "ppg_per_million")
    return filter_top_ranks(
        value_metrics, ["season"], "ppg_per_million", "value_rank", top_n
    )


def aggregate_pay_by_position_and_age(paid_stints: DataFrame) -> DataFrame:
    """Aggregate salary and scoring over the cube of decade, position and age.

    ``rolled_up`` is a grouping ID bitmask (decade=4, position=2, age=1) that distinguishes subtotals from actual nulls.
    """
    dimensions = ["decade", "position", "age"]
    group_cols = ["rolled_up", *dimensions]
    stints = materialize(
        paid_stints.select(
            decade(F.col("season")).alias("decade"),
            "position",
            "age",
            "player_name",
            "salary",
            "ppg",
        )
    )
    expanded = stints.withColumn(
        "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).withColumns(
        {
            name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in zip(dimensions, (4, 2, 1))
        }
    )
    means = expanded.groupBy(*group_cols).agg(
        F.count("*").alias("stints"),
        F.count_distinct("player_name").alias("players"),
        F.avg("salary").alias("mean_salary"),
        F.avg("ppg").alias("mean_ppg"),
    )
    distribution = compute_distribution(expanded, group_cols, "salary")
    medians = distribution.groupBy(*group_cols).agg(
        quantile("salary", 0.5).alias("median_salary")
    )
    cube = null_safe_join(means, medians, group_cols)
    return cube.select(
        *group_cols, "stints", "players", "mean_salary", "median_salary", "mean_ppg"
    )


def compute_draft_class_outcomes(
    roster: DataFrame, careers: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Aggregate career totals and earnings by draft year and position.

    Statistics identify players only by name, so they are joined only to players whose name is unique on the roster.
    """
    group_cols = ["draft_year", "pos"]
    roster_summary = roster.groupBy(*group_cols).agg(
        F.count("*").alias("people"), F.avg("height_inches").alias("mean_height")
    )
    uniquely_named = (
        roster.filter(all_not_null("full_name"))
        .groupBy(F.col("full_name").alias("player_name"))
        .agg(
            F.count("*").alias("bearers"),
            *[F.min(name).alias(name) for name in group_cols],
        )
        .filter(F.col("bearers") == 1)
    )
    earnings = salaries.groupBy("player_name").agg(
        F.sum("salary_inflation_adj").alias("adjusted_earnings")
    )
    sum_cols = ["career_games", "career_points", "adjusted_earnings"]
    outcomes = (
        uniquely_named.join(careers, "player_name", "left")
        .join(earnings, "player_name", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("identifiable"),
            F.count("career_games").alias("established"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    return null_safe_join(roster_summary, outcomes, group_cols, "left").fillna(
        0, ["identifiable", "established", *sum_cols]
    )
