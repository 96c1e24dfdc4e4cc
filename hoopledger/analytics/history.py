"""Version history (SCD Type 2) of box-score lines, for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning
from hoopledger.analytics.corrections import (
    CORRECTION_ORDER,
    LINE_KEY,
    parse_corrections,
)
from hoopledger.operators.dedupe import deduplicate_by_key
from hoopledger.operators.joins import HOT_KEY_ROWS
from hoopledger.operators.ordered import OrderedBlocks
from hoopledger.operators.sieve import find_duplicate_hashes, bloom_split_by_hashes
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.layouts import BOX_SCORES, ROW_INDEX

_VALUE_COLUMNS = [field.name for field in BOX_SCORES.fields]


def build_line_versions(
    raw_box_scores: DataFrame, feed: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build one row per version of each line, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    At any point in time the latest correction issued so far applies. Without one, of the played lines filed so far,
    the earliest in the export applies. ``valid_to`` is null for the current version, and ``fix_id`` identifies the
    correction that created the version, if any.
    A line with more than ``hot_key_rows`` filings and corrections is split across several tasks to mitigate skew.
    """
    events = write_scratch_table(_build_change_events(raw_box_scores, feed))
    duplicate_hashes = write_scratch_table(find_duplicate_hashes(events, LINE_KEY))
    # Most lines are filed once and never corrected, so they can skip the shuffle and sort.
    multi_event_rows, single_event_rows = bloom_split_by_hashes(
        events, LINE_KEY, duplicate_hashes
    )
    single_versions = single_event_rows.filter(~F.col("removed"))
    single_versions = single_versions.withColumns(
        {"version_no": F.lit(1), "valid_to": F.lit(None).cast("timestamp_ntz")}
    )
    hot_key_hashes = duplicate_hashes.filter(F.col("count") > hot_key_rows)
    if hot_key_hashes.isEmpty():
        periods = _build_validity_periods(multi_event_rows)
    else:
        hot_key_events, regular_events = bloom_split_by_hashes(
            multi_event_rows, LINE_KEY, hot_key_hashes
        )
        periods = _build_validity_periods(regular_events).unionByName(
            _build_validity_periods_in_blocks(hot_key_events)
        )
    return single_versions.select(*periods.columns).unionByName(periods)


def get_lines_as_of(versions: DataFrame, timestamp: str) -> DataFrame:
    """Return the versions valid at ``timestamp``, given as ``YYYY-MM-DD hh:mm:ss`` in UTC."""
    as_of = F.lit(timestamp).cast("timestamp_ntz")
    return versions.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )


def _build_change_events(raw_box_scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Union played lines and valid corrections, with their filing or issue time and a precedence ``rank``."""
    filed_lines = raw_box_scores.select(
        *BOX_SCORES.typed_columns(), ROW_INDEX, F.col("filed_at").alias("valid_from")
    )
    filed_lines = filed_lines.filter(cleaning.is_valid_row(BOX_SCORES)).withColumn(
        "removed", F.lit(False)
    )
    events = filed_lines.unionByName(
        parse_corrections(feed).withColumn("valid_from", F.col("issued_at")),
        allowMissingColumns=True,
    )
    return events.withColumn(
        "rank", F.struct(*CORRECTION_ORDER, F.bitwise_not(ROW_INDEX).alias("earliness"))
    )


def _build_validity_periods(events: DataFrame) -> DataFrame:
    """Build validity periods from each line's change events, in a single shuffle."""
    rank, line = F.col("rank"), F.col("line")
    window = Window.partitionBy(*LINE_KEY).orderBy("valid_from", rank.desc())
    return (
        events.withColumn(
            "best", F.max(rank).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .filter(F.col("best").isNull() | (rank > F.col("best")))
        .select(
            *LINE_KEY,
            "valid_from",
            "rank",
            F.when(~F.col("removed"), F.struct(*_VALUE_COLUMNS)).alias("line"),
        )
        .withColumn("previous", F.lag(line).over(window))
        .filter(~line.eqNullSafe(F.col("previous")))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter(line.isNotNull())
        .select(
            "line.*",
            F.row_number().over(window).alias("version_no"),
            "valid_from",
            "valid_to",
            "rank.fix_id",
        )
    )


def _build_validity_periods_in_blocks(events: DataFrame) -> DataFrame:
    """Build periods like :func:`_build_validity_periods`, splitting events into ordered blocks to handle hot keys."""
    rank, line = F.col("rank"), F.col("line")
    deduplicated_events = deduplicate_by_key(
        events, [*LINE_KEY, "valid_from"], rank.desc()
    ).select(
        *LINE_KEY,
        "valid_from",
        "rank",
        F.when(~F.col("removed"), F.struct(*_VALUE_COLUMNS)).alias("line"),
    )

    def split_into_blocks(df: DataFrame) -> OrderedBlocks:
        return OrderedBlocks.cut(
            df.select(*deduplicated_events.columns), LINE_KEY, ["valid_from"]
        )

    with_prior_max_rank = (
        split_into_blocks(deduplicated_events)
        .with_running(maxima_before={"best": rank})
        .rows()
    )
    effective_events = with_prior_max_rank.filter(
        F.col("best").isNull() | (rank > F.col("best"))
    )
    with_previous_line = (
        split_into_blocks(effective_events)
        .with_neighbours(
            lambda window: {"previous": F.lag(line).over(window)}, before=1
        )
        .rows()
    )
    return (
        split_into_blocks(
            with_previous_line.filter(~line.eqNullSafe(F.col("previous")))
        )
        .with_running(sums_before={"earlier_versions": line.isNotNull().cast("int")})
        .with_neighbours(
            lambda window: {"valid_to": F.lead("valid_from").over(window)}, after=1
        )
        .rows()
        .filter(line.isNotNull())
        .selectExpr(
            "line.*",
            "int(earlier_versions + 1) AS version_no",
            "valid_from",
            "valid_to",
            "rank.fix_id",
        )
    )
