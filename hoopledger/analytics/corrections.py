"""Upsert logic for applying late-arriving lines, corrections and salary deliveries to the cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning, views
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.changes import (
    ChangeSet,
    compute_upsert_changes,
    prefilter_by_keys,
)
from hoopledger.operators.dedupe import deduplicate_by_key
from hoopledger.operators.joins import null_safe_join, union_all
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.layouts import BOX_SCORES, ROW_INDEX, SALARIES

LINE_KEY = list(BOX_SCORES.key)
# When a line has several corrections, the highest by these columns takes precedence.
CORRECTION_ORDER = ("issued_at", "fix_id")
_SALARY_COLUMNS = ("salary", "salary_inflation_adj")


def prepare_lines(raw_box_scores: DataFrame) -> DataFrame:
    """Return cleaned lines with lineage columns: ``row_idx`` for exports, ``issued_at`` and ``fix_id`` for corrections.

    Deletes are stored as tombstones, flagged ``removed``, so that an older record cannot reinsert the line.
    """
    null_correction_columns = {
        "issued_at": F.lit(None).cast("timestamp_ntz"),
        "fix_id": F.lit(None).cast("bigint"),
    }
    return cleaning.clean_with_row_index(raw_box_scores, BOX_SCORES).withColumns(
        {**null_correction_columns, "removed": F.lit(False)}
    )


def prepare_corrections(feed: DataFrame) -> DataFrame:
    """Return the latest correction for each line in the feed, with the same columns as :func:`prepare_lines`."""
    latest = deduplicate_by_key(
        parse_corrections(feed), LINE_KEY, *map(F.desc, CORRECTION_ORDER)
    )
    return cleaning.add_line_metrics(latest).withColumn(
        ROW_INDEX, F.lit(None).cast("bigint")
    )


def get_active_lines(stored_lines: DataFrame) -> DataFrame:
    """Return the stored lines excluding tombstones, with their source ``fix_id``, if any."""
    return stored_lines.filter(~F.col("removed")).drop(
        ROW_INDEX, "issued_at", "removed"
    )


def compute_line_upsert(
    stored_lines: DataFrame, *batches: DataFrame, entering_only: bool = False
) -> ChangeSet:
    """Compute the change set for upserting prepared lines and corrections.

    The latest correction takes precedence, falling back to the earliest line in the export.
    Each batch must have one row per line. See :func:`compute_upsert_changes` for ``entering_only``.
    """
    precedence = F.struct(*CORRECTION_ORDER, F.bitwise_not(ROW_INDEX))
    first_batch, *other_batches = batches
    return compute_upsert_changes(
        stored_lines, first_batch, LINE_KEY, precedence, other_batches, entering_only
    )


def find_competing_corrections(stored_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored lines that could take precedence over a correction in the feed.

    A correction with a timestamp or an ID overrides every exported line, so only stored corrections matter. Their
    ``row_idx`` is null, which lets the Parquet scan skip row groups that contain none. A correction with neither a
    timestamp nor an ID can be outranked by any line.
    """
    unranked_corrections = feed.filter(F.isnull("issued_at") & F.isnull("fix_id"))
    return (
        stored_lines.filter(F.isnull(ROW_INDEX))
        if unranked_corrections.isEmpty()
        else stored_lines
    )


def parse_corrections(feed: DataFrame) -> DataFrame:
    """Cast the valid rows of the correction feed, flagging deletes and upserts of unplayed lines as ``removed``."""
    valid_rows = feed.filter(
        F.col("fix_kind").isin("upsert", "delete") & all_not_null(*LINE_KEY)
    )
    corrections = valid_rows.select(
        *CORRECTION_ORDER, "fix_kind", *BOX_SCORES.typed_columns()
    )
    is_active = (F.col("fix_kind") == "upsert") & cleaning.is_valid_row(BOX_SCORES)
    return corrections.withColumn("removed", ~F.coalesce(is_active, F.lit(False))).drop(
        "fix_kind"
    )


def compute_changed_averages(
    stored_averages: DataFrame, lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the stints whose stored averages the correction feed changes, with new metrics and a ``change_kind``.

    Only stints that lose a line or appear in a correction are recomputed. Superseded corrections are included, as an
    earlier run may have applied them. Lines are filtered and pre-aggregated map-side, so only partial sums are shuffled.
    """
    change_set = compute_line_upsert(lines, prepare_corrections(feed))
    stint_key = ("season", "team", "player_name")
    affected_stints = write_scratch_table(
        change_set.leaving.select(*stint_key)
        .union(parse_corrections(feed).select(*stint_key))
        .distinct()
    )
    metrics = F.struct(
        *[name for name in stored_averages.columns if name not in views.STINT_KEY]
    )
    old_averages = prefilter_by_keys(stored_averages, affected_stints).select(
        *views.STINT_KEY, metrics.alias("old")
    )
    corrected_lines = prefilter_by_keys(
        get_active_lines(change_set.outcome()), affected_stints
    )
    new_averages = views.season_averages(corrected_lines).select(
        *views.STINT_KEY, metrics.alias("new")
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    joined = null_safe_join(
        null_safe_join(affected_stints, old_averages, views.STINT_KEY, "left"),
        new_averages,
        views.STINT_KEY,
        "left",
    )
    changed_stints = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed_stints.select(
        *views.STINT_KEY, "new.*", change_kind.alias("change_kind")
    )


def prepare_salaries(exported_salaries: DataFrame) -> DataFrame:
    """Return cleaned salaries with lineage columns: ``row_idx`` for the export, file metadata for deliveries."""
    file_column_types = {
        "delivered_at": "timestamp_ntz",
        "file_name": "string",
        "line_no": "bigint",
    }
    return exported_salaries.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in file_column_types.items()
        }
    )


def prepare_delivered_salaries(delivered_lines: DataFrame) -> DataFrame:
    """Return the latest valid salary per player and season, with the same columns as :func:`prepare_salaries`."""
    valid_rows = delivered_lines.filter(
        (F.col("status") == "ok") & all_not_null(*SALARIES.key, "salary")
    )
    lineage_columns = {
        ROW_INDEX: F.lit(None).cast("bigint"),
        "line_no": F.col("line_no").cast("bigint"),
    }
    salaries = valid_rows.select(
        *SALARIES.key, *_SALARY_COLUMNS, "delivered_at", "file_name", "line_no"
    ).withColumns(lineage_columns)
    return deduplicate_by_key(salaries, SALARIES.key, _salary_precedence().desc())


def compute_salary_upsert(
    stored_salaries: DataFrame, *batches: DataFrame, entering_only: bool = False
) -> ChangeSet:
    """Compute the change set for upserting prepared salaries. The latest file overrides older files and the export."""
    incoming = deduplicate_by_key(
        union_all(batches), SALARIES.key, _salary_precedence().desc()
    )
    return compute_upsert_changes(
        stored_salaries,
        incoming,
        SALARIES.key,
        _salary_precedence(),
        entering_only=entering_only,
    )


def classify_salary_outcomes(
    change_set: ChangeSet, delivered_salaries: DataFrame
) -> DataFrame:
    """Label each salary after the upsert as ``inserted``, ``updated`` or ``confirmed`` by a file, otherwise ``kept``."""
    join_keys = list(SALARIES.key)
    previous_salaries = change_set.stored.select(
        *join_keys, F.struct(*_SALARY_COLUMNS).alias("held")
    )
    source_files = delivered_salaries.select(
        *join_keys, "file_name", F.col("file_name").alias("source_file")
    )
    outcome = (
        F.when(F.col("source_file").isNull(), "kept")
        .when(F.col("held").isNull(), "inserted")
        .when(F.col("held") == F.struct(*_SALARY_COLUMNS), "confirmed")
        .otherwise("updated")
    )
    salaries = (
        change_set.outcome()
        .join(previous_salaries, join_keys, "left")
        .join(source_files, [*join_keys, "file_name"], "left")
    )
    return salaries.select(
        *join_keys, *_SALARY_COLUMNS, outcome.alias("outcome"), "source_file"
    )


def _salary_precedence() -> Column:
    """Build the precedence key: latest delivery, then highest file name, then earliest row in the file or export."""
    return F.struct(
        "delivered_at", "file_name", F.bitwise_not("line_no"), F.bitwise_not(ROW_INDEX)
    )
