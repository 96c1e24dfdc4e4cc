"""Jobs that update stored tables incrementally.

The functions that take a :class:`StoredTable` are the recurring steps. Each is safe to rerun, even if interrupted.
The jobs below them first seed the table if it does not yet exist in the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning, corrections, history, views
from hoopledger.operators.changes import ChangeSet
from hoopledger.operators.joins import union_all
from hoopledger.plans import inputs
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.layouts import BOX_SCORES, ROW_INDEX, SALARIES
from hoopledger.sources.parquet import read_table
from hoopledger.sources.salary_files import parse_salary_lines
from hoopledger.sources.stored_table import StoredTable
from hoopledger.workspace import Workspace

FIXES_TABLE = "box_score_fixes"
LINES_TABLE = "box_score_lines"
SALARIES_TABLE = "salaries"
HISTORY_TABLE = "box_score_history"
FIRST_LOAD_CUTOFF = "2016-01-01 00:00:00"


def merge_delivery(lines: StoredTable, raw_delivery: DataFrame) -> DataFrame:
    """Upsert newly filed box scores into the stored lines, and count the rows added and removed per season."""
    change_set = corrections.compute_line_upsert(
        lines.read(), corrections.prepare_lines(raw_delivery)
    )
    rows_by_metric = {
        "rows_before": change_set.stored,
        "rows_added": change_set.entering,
        "rows_removed": change_set.leaving,
    }
    report = write_scratch_table(
        union_all(
            df.select("season", "removed", F.lit(name).alias("part"))
            for name, df in rows_by_metric.items()
        )
        .filter(~F.col("removed"))
        .groupBy("season")
        .agg(
            *[F.count_if(F.col("part") == name).alias(name) for name in rows_by_metric]
        )
        .withColumn(
            "rows_after",
            F.col("rows_before") + F.col("rows_added") - F.col("rows_removed"),
        )
    )
    lines.apply(change_set)
    return report


def merge_fixes(lines: StoredTable, feed: DataFrame) -> None:
    """Apply corrections to the stored lines. The feed may arrive in arbitrary batches and in any order."""
    # A line is only replaced by one with higher precedence, so superseded versions cannot block a valid update.
    competing = corrections.find_competing_corrections(
        lines.read(with_former=True), feed
    )
    lines.apply(
        corrections.compute_line_upsert(
            competing, corrections.prepare_corrections(feed), entering_only=True
        )
    )


def merge_averages(
    averages: StoredTable, lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Update the stored averages of ``lines`` for the full correction feed, and return the stints that changed.

    Call this before merging the feed into the stored lines: it needs to see which stints lose lines to corrections.
    """
    existing = averages.read()
    changed = write_scratch_table(
        corrections.compute_changed_averages(existing, lines, feed)
    )
    change_kind = F.col("change_kind")
    stale_keys = changed.filter(change_kind != "added").select(*views.STINT_KEY)
    averages.apply(
        ChangeSet(
            existing,
            stale_keys,
            entering=changed.filter(change_kind != "removed").drop("change_kind"),
        )
    )
    return changed


def merge_salaries(salaries: StoredTable, delivered_lines: DataFrame) -> DataFrame:
    """Upsert delivered salaries into the stored table, and return all salaries with their merge outcome."""
    incoming = corrections.prepare_delivered_salaries(delivered_lines)
    change_set = corrections.compute_salary_upsert(salaries.read(), incoming)
    salaries.apply(change_set)
    return corrections.classify_salary_outcomes(change_set, incoming)


def incremental_box_score_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filed_since: str = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Upsert lines filed at or after ``filed_since`` into the table of earlier lines, writing only the changes."""
    raw = inputs.raw(spark, data_dir, BOX_SCORES)
    is_new = F.col("filed_at") >= F.lit(filed_since).cast("timestamp_ntz")
    initial_load = corrections.prepare_lines(raw.filter(~is_new))
    lines = Workspace(spark, out_dir).seeded_table(
        LINES_TABLE, initial_load, BOX_SCORES.key
    )
    return merge_delivery(lines, raw.filter(is_new))


def merge_box_score_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the correction feed's updates, inserts and deletes to the stored lines, and return the corrected table."""
    cleaned = corrections.prepare_lines(inputs.raw(spark, data_dir, BOX_SCORES))
    lines = Workspace(spark, out_dir).seeded_table(LINES_TABLE, cleaned, BOX_SCORES.key)
    merge_fixes(lines, read_table(spark, data_dir, FIXES_TABLE))
    return corrections.get_active_lines(lines.read())


def compact_box_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compact merged deliveries and corrections into the stored lines for faster reads, and count lines per season."""
    empty_lines = corrections.prepare_lines(
        inputs.create_empty_raw_table(spark, BOX_SCORES)
    )
    lines = Workspace(spark, out_dir).table(LINES_TABLE, empty_lines, BOX_SCORES.key)
    lines.compact()
    return corrections.get_active_lines(lines.read()).groupBy("season").count()


def box_score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each box-score line with its validity period (SCD Type 2)."""
    versions = history.build_line_versions(
        inputs.raw(spark, data_dir, BOX_SCORES),
        read_table(spark, data_dir, FIXES_TABLE),
    )
    return Workspace(spark, out_dir).write(versions, HISTORY_TABLE)


def box_scores_as_of(spark: SparkSession, out_dir: str, moment: str) -> DataFrame:
    """Return a point-in-time snapshot of the lines from the history table in the output directory."""
    return history.get_lines_as_of(
        spark.read.parquet(Workspace(spark, out_dir).path(HISTORY_TABLE)), moment
    )


def update_season_averages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute only the stints affected by corrections, update the stored averages, and return the changes."""
    cleaned = corrections.prepare_lines(inputs.raw(spark, data_dir, BOX_SCORES))
    lineage_cols = ("game_id", ROW_INDEX, *corrections.CORRECTION_ORDER, "removed")
    lines = write_scratch_table(
        cleaned.select(*lineage_cols, *views.SEASON_AVERAGE_INPUTS), dense=True
    )
    averages = Workspace(spark, out_dir).seeded_table(
        "season_averages", views.season_averages(lines), views.STINT_KEY
    )
    return merge_averages(averages, lines, read_table(spark, data_dir, FIXES_TABLE))


def read_salary_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every line of the delivered salary files using each file's header, and quarantine rejected lines."""
    return _read_validated_salary_lines(Workspace(spark, out_dir), data_dir).drop(
        "delivered_at"
    )


def upsert_salary_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered salary files, keeping the latest record per key, and return each row's merge outcome."""
    workspace = Workspace(spark, out_dir)
    exported = cleaning.clean_with_row_index(
        inputs.raw(spark, data_dir, SALARIES), SALARIES
    )
    salaries = workspace.seeded_table(
        SALARIES_TABLE, corrections.prepare_salaries(exported), SALARIES.key
    )
    return merge_salaries(salaries, _read_validated_salary_lines(workspace, data_dir))


def _read_validated_salary_lines(workspace: Workspace, data_dir: str) -> DataFrame:
    lines = write_scratch_table(
        parse_salary_lines(read_table(workspace.spark, data_dir, "salary_files"))
    )
    rejected = lines.filter(F.col("status") != "ok").select(
        "file_name", "line_no", "status", "line"
    )
    workspace.write(rejected, "quarantine/salary_files")
    return lines.drop("line")
