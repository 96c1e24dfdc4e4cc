"""Clean the four raw exports into typed tables with one row per key.

Each export is cast, then filtered, then deduplicated. The order matters: deduplicating first could keep an unplayed
line and drop its played duplicate. For each key, the earliest row in the export is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hoopledger.functions.measures import FREE_THROW_PERCENT, STANDARD_MINUTES, is_home
from hoopledger.functions.rounding import rounded_quotient_sql
from hoopledger.operators.dedupe import deduplicate_by_key, filter_and_deduplicate
from hoopledger.operators.sieve import bloom_split_duplicates
from hoopledger.sources.layouts import (
    BOX_SCORES,
    PAYROLL,
    ROW_INDEX,
    SALARIES,
    SEASON_STATS,
    Layout,
)

# Team code of the extra row that holds a traded player's season totals.
TOTAL_ROW_TEAM = "TOT"


def get_drop_reason(layout: Layout) -> Column:
    """Return the reason a typed row fails the export's validity filter, or null if the row is valid."""
    if layout is BOX_SCORES:
        return F.when(F.col("minutes").isNull(), "no_minutes").when(
            F.col("minutes") <= 0, "not_played"
        )
    if layout is SEASON_STATS:
        return F.when(F.col("team").isNull(), "no_team").when(
            F.col("team") == TOTAL_ROW_TEAM, "total_row"
        )
    return F.when(~is_valid_row(layout), "no_amount")


def is_valid_row(layout: Layout) -> Column:
    """Return the export's validity predicate, defined on its typed columns."""
    return {
        BOX_SCORES.dataset: F.col("minutes") > 0,
        SEASON_STATS.dataset: F.col("team") != TOTAL_ROW_TEAM,
        SALARIES.dataset: F.col("salary").isNotNull(),
        PAYROLL.dataset: F.col("payroll").isNotNull(),
    }[layout.dataset]


def typed(raw: DataFrame, layout: Layout) -> DataFrame:
    """Rename and cast raw columns to the layout's schema, keeping ``row_idx`` and dropping any other columns."""
    return raw.select(*layout.typed_columns(), ROW_INDEX)


def filter_played_lines(raw_box_scores: DataFrame) -> DataFrame:
    """Return the raw box-score rows with positive minutes, still untyped."""
    return raw_box_scores.filter(BOX_SCORES.field("minutes").typed() > 0)


def add_line_metrics(lines: DataFrame) -> DataFrame:
    """Add per-36 rates, true shooting percentage and the home flag to typed box-score lines."""

    def per36(stat: str) -> Column:
        rate = F.expr(
            rounded_quotient_sql(f"{stat} * {STANDARD_MINUTES}L", "minutes", 1)
        )
        # Reference the expression twice so that subexpression elimination gives it its own generated method.
        # Inlined, the generated code is too large for the JVM to compile.
        return F.least(rate, rate)

    attempts_in_hundredths = (
        f"fg_attempted * 100L + ft_attempted * {FREE_THROW_PERCENT}L"
    )
    true_shooting = rounded_quotient_sql(
        "points * 50L", attempts_in_hundredths, 3, "bigint"
    )
    return lines.withColumns(
        {
            "pts_per36": per36("points"),
            "reb_per36": per36("rebounds"),
            "ast_per36": per36("assists"),
            "true_shooting_pct": F.expr(true_shooting),
            "is_home": is_home(F.col("matchup")),
        }
    )


def clean_with_row_index(raw: DataFrame, layout: Layout) -> DataFrame:
    """Clean an export and keep ``row_idx``, for downstream jobs that need it as a tiebreaker."""
    if layout is BOX_SCORES:
        # Most lines are unique and can skip the shuffle. The key columns are strings, so split before casting.
        duplicate_candidates, unique_rows = map(
            _parse_box_scores,
            bloom_split_duplicates(filter_played_lines(raw), layout.key),
        )
        return add_line_metrics(
            deduplicate_by_key(duplicate_candidates, layout.key, ROW_INDEX).unionByName(
                unique_rows
            )
        )
    valid_rows = typed(raw, layout).filter(is_valid_row(layout))
    return (
        deduplicate_by_key(valid_rows, layout.key, ROW_INDEX)
        if layout.key
        else valid_rows
    )


def clean(raw: DataFrame, layout: Layout) -> DataFrame:
    """Cast, filter and deduplicate one export."""
    return clean_with_row_index(raw, layout).drop(ROW_INDEX)


def clean_for_storage(raw: DataFrame, layout: Layout) -> DataFrame:
    """Clean an export like :func:`clean`, optimized for jobs that keep every column.

    Without column pruning, season statistics are wide enough to justify a Bloom filter split before the shuffle.
    """
    if layout is not SEASON_STATS:
        return clean(raw, layout)
    duplicate_candidates, unique_rows = bloom_split_duplicates(
        raw, [layout.field(name).typed() for name in layout.key]
    )
    return clean(duplicate_candidates, layout).unionByName(
        typed(unique_rows, layout).filter(is_valid_row(layout)).drop(ROW_INDEX)
    )


def clean_and_count(
    raw: DataFrame, layout: Layout, observation: Observation
) -> DataFrame:
    """Clean an export like :func:`clean` and record row counts in ``observation``.

    The metrics are ``seen`` (input), ``wanted`` (after filtering) and ``kept`` (after deduplication).
    """
    deduplicated = filter_and_deduplicate(
        typed(raw, layout), layout.key, ROW_INDEX, is_valid_row(layout), observation
    )
    return _add_metrics(deduplicated, layout).drop(ROW_INDEX)


def _parse_box_scores(raw_box_scores: DataFrame) -> DataFrame:
    """Cast box scores like :func:`typed`, but reference each parse expression twice.

    Subexpression elimination then moves the parsing out of the main generated method, leaving room for the metrics.
    """
    field_exprs = {field: field.typed() for field in BOX_SCORES.fields}
    columns = [
        (expr if field.parser is F.col else F.least(expr, expr)).alias(field.name)
        for field, expr in field_exprs.items()
    ]
    return raw_box_scores.select(*columns, ROW_INDEX)


def _add_metrics(df: DataFrame, layout: Layout) -> DataFrame:
    return add_line_metrics(df) if layout is BOX_SCORES else df
