"""Process the correction feed, which contains out-of-order and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics.corrections import (
    CORRECTION_ORDER,
    LINE_KEY,
    parse_corrections,
)
from hoopledger.streaming.feeds import FIX_FEED, run_stream
from hoopledger.streaming.upkeep import RecomputedSummary, merge_batch
from hoopledger.workspace import Workspace

_REPORTED_STATS = ("minutes", "points", "rebounds", "assists")


def deduplicate_fixes(raw_fixes_df: DataFrame) -> DataFrame:
    """Return the distinct valid fixes. Statistics are null for fixes that delete a line."""
    stat_columns = [
        F.when(~F.col("removed"), F.col(name)).alias(name) for name in _REPORTED_STATS
    ]
    return (
        parse_corrections(raw_fixes_df)
        .select(*LINE_KEY, *CORRECTION_ORDER, "removed", *stat_columns, "season")
        .distinct()
    )


def standing_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix and the fix count for each line, given the output of :func:`deduplicate_fixes`."""
    output_columns = ("fix_id", "issued_at", "removed", *_REPORTED_STATS, "season")
    return (
        fixes.groupBy("player_name", "game_id")
        .agg(
            F.max_by(F.struct(*output_columns), F.struct(*CORRECTION_ORDER)).alias(
                "fix"
            ),
            F.count("*").alias("fixes_seen"),
        )
        .select("player_name", "game_id", "fix.*", "fixes_seen")
    )


def stream_box_score_fixes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest fix for each line. A late-arriving older fix never overrides a newer one.

    Redeliveries are detected using a persisted log of all fixes. Deduplicating in the streaming state store would
    cause skew by sending every copy of a heavily duplicated fix to the same task.
    """
    workspace = Workspace(spark, out_dir)
    table_name = "live_standing_fixes"
    empty_fixes_df = deduplicate_fixes(FIX_FEED.no_rows(spark))
    fix_log = workspace.table("fix_log", empty_fixes_df, ["fix_id", *LINE_KEY])
    latest_fixes = RecomputedSummary(
        workspace.table(table_name, standing_fixes(empty_fixes_df), LINE_KEY),
        standing_fixes,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        merge_batch(
            fix_log, deduplicate_fixes(batch_df), F.col("issued_at"), latest_fixes
        )

    run_stream(
        FIX_FEED.read(spark, data_dir),
        "append",
        upsert_batch,
        workspace,
        table_name,
        every,
    )
    return latest_fixes.table.read().drop("season")
