"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import consistency, identity, people, quality, views
from hoopledger.operators.joins import union_all
from hoopledger.plans import inputs
from hoopledger.session import run_concurrently
from hoopledger.sources.layouts import (
    BOX_SCORES,
    LAYOUTS,
    ROW_INDEX,
    SEASON_STATS,
    Layout,
)
from hoopledger.sources.parquet import read_table
from hoopledger.workspace import Workspace


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type that fits all values of each raw column, and report the supporting counts."""
    return union_all(
        _with_table_name(
            quality.profile_column_types(inputs.raw(spark, data_dir, layout)), layout
        )
        for layout in LAYOUTS
    )


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and list the rows that cleaning drops, storing their raw values and the drop reason."""
    workspace = Workspace(spark, out_dir)

    def quarantine(layout: Layout) -> DataFrame:
        dropped = quality.get_dropped_rows(inputs.raw(spark, data_dir, layout), layout)
        quarantined = workspace.write(dropped, f"quarantine/{layout.raw_table}")
        return _with_table_name(
            quarantined.select(ROW_INDEX, "reason", "kept_row_idx"), layout
        )

    return union_all(run_concurrently(spark, quarantine, LAYOUTS))


def stat_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which box-score statistics are present, missing or malformed in each season."""
    return quality.compute_stat_coverage(inputs.raw(spark, data_dir, BOX_SCORES))


def conflicting_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player-games with conflicting duplicate lines, where it matters which one deduplication keeps."""
    return quality.find_conflicting_lines(inputs.raw(spark, data_dir, BOX_SCORES))


def box_score_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per rule, the cleaned lines that have a missing key or fail an arithmetic consistency check."""
    return quality.find_rule_violations(inputs.lines(spark, data_dir))


def reconcile_season_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile box scores with season statistics for each stint."""
    averages = views.season_averages(inputs.lines(spark, data_dir))
    return consistency.reconcile_sources(averages, inputs.stats(spark, data_dir))


def check_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each traded player's stints sum to the total row that cleaning drops."""
    return consistency.reconcile_total_rows(inputs.raw(spark, data_dir, SEASON_STATS))


def check_inflation_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries whose inflation-adjusted amount (the salary models' label) is missing or an outlier."""
    return consistency.find_inflation_outliers(inputs.salaries(spark, data_dir))


def salary_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the players and dollars per season left unmatched when joining statistics to salaries by exact name."""
    return identity.compute_join_coverage(
        inputs.stats(spark, data_dir), inputs.salaries(spark, data_dir)
    )


def match_salary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match salaries to players whose names differ by case, accents, punctuation or one typo."""
    return identity.suggest_name_matches(
        inputs.stats(spark, data_dir), inputs.salaries(spark, data_dir)
    )


def find_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple players, whose careers the other reports merge."""
    return identity.find_ambiguous_names(
        inputs.stats(spark, data_dir), read_table(spark, data_dir, "player_roster")
    )


def resolve_player_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a person ID for every stint and salary, linking name variants and separating players who share a name."""
    sources = (
        read(spark, data_dir) for read in (inputs.lines, inputs.stats, inputs.salaries)
    )
    return Workspace(spark, out_dir).write(
        people.resolve_person_ids(*sources), "player_identities"
    )


def _with_table_name(report: DataFrame, layout: Layout) -> DataFrame:
    return report.select(F.lit(layout.raw_table).alias("table_name"), "*")
