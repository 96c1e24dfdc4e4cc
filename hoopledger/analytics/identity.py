"""Data quality checks for joins on exact player name: unmatched salaries, misspellings and ambiguous names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.functions.names import normalize_name
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.fuzzy import join_within_one_edit
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.scratch import materialize

# One person's estimated birth year (season minus age) can vary by a year, depending on their birthday.
MIN_BIRTH_YEAR_GAP = 2


def _join_on_exact_name(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return every player-season in either source, with ``has_stats``, ``has_salary`` and the nominal ``salary``."""
    join_keys = ["player_name", "season"]
    stats_rows = stats.select(*join_keys, F.lit(True).alias("has_stats"))
    salary_rows = salaries.select(*join_keys, F.lit(False).alias("has_stats"), "salary")
    return (
        stats_rows.unionByName(salary_rows, allowMissingColumns=True)
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(F.bool_or("has_stats").alias("has_stats"), F.max("salary").alias("salary"))
        .withColumn("has_salary", F.col("salary").isNotNull())
    )


def compute_join_coverage(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute matched and unmatched player counts and salary totals per season for the exact-name join."""
    has_stats = F.col("has_stats")
    has_salary = F.col("has_salary")
    return (
        _join_on_exact_name(stats, salaries)
        .groupBy("season")
        .agg(
            F.count_if(has_stats & has_salary).alias("matched_players"),
            F.count_if(~has_salary).alias("stats_only_players"),
            F.count_if(~has_stats).alias("salary_only_players"),
            F.sum(F.when(has_stats & has_salary, F.col("salary")).otherwise(0)).alias(
                "matched_salary"
            ),
            F.sum(F.when(~has_stats, F.col("salary")).otherwise(0)).alias(
                "unmatched_salary"
            ),
        )
    )


def suggest_name_matches(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Fuzzy-match each salary without statistics to the closest name in that season with statistics but no salary.

    Candidates must be within an edit distance of one, ignoring case, accents and non-letter characters.
    """
    unmatched = materialize(
        _join_on_exact_name(stats, salaries)
        .filter(F.col("has_stats") != F.col("has_salary"))
        .select(
            "player_name",
            "season",
            "has_stats",
            normalize_name(F.col("player_name")).alias("folded"),
        )
    )
    has_letters = F.col("folded") != ""
    candidate_names = (
        unmatched.filter(F.col("has_stats") & has_letters)
        .groupBy("season", F.col("folded").alias("candidate"))
        .agg(F.min("player_name").alias("stats_name"), F.count("*").alias("spellings"))
    )
    unmatched_salaries = unmatched.filter(~F.col("has_stats"))
    best_matches = (
        join_within_one_edit(
            unmatched_salaries.filter(has_letters),
            "folded",
            candidate_names,
            "candidate",
            ["season"],
        )
        .join(candidate_names, ["season", "candidate"])
        .groupBy("season", "folded")
        .agg(
            F.min(F.struct("distance", "stats_name")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return (
        unmatched_salaries.join(
            prepare_skew_join_lookup(best_matches), ["season", "folded"], "left"
        )
        .select(
            F.col("player_name").alias("salary_name"),
            "season",
            "best.stats_name",
            "best.distance",
            "candidates",
        )
        .fillna({"candidates": 0})
    )


def find_ambiguous_names(stats: DataFrame, roster: DataFrame) -> DataFrame:
    """Find names shared by several players, based on multiple roster entries or inconsistent birth years."""
    stints = stats.select(
        "player_name",
        F.lit(False).alias("on_roster"),
        F.try_subtract("season", "age").alias("born"),
    )
    roster_names = roster.select(
        F.col("full_name").alias("player_name"), F.lit(True).alias("on_roster")
    )
    birth_year_gap = F.col("last_birth_year").cast("bigint") - F.col("first_birth_year")
    return (
        stints.unionByName(roster_names, allowMissingColumns=True)
        .filter(all_not_null("player_name"))
        .groupBy("player_name")
        .agg(
            F.count_if("on_roster").alias("roster_people"),
            F.count_distinct("born").alias("birth_years"),
            F.min("born").alias("first_birth_year"),
            F.max("born").alias("last_birth_year"),
            F.count_if(~F.col("on_roster")).alias("stints"),
        )
        .filter((F.col("roster_people") > 1) | (birth_year_gap >= MIN_BIRTH_YEAR_GAP))
    )
