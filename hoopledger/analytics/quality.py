"""Data quality checks for the exports: column profiling, dropped-row audits and validation rules."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning
from hoopledger.functions.nulls import all_not_null
from hoopledger.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_double,
    parse_integer,
)
from hoopledger.operators.dedupe import find_duplicate_keys
from hoopledger.operators.joins import HOT_KEY_ROWS, disable_broadcast, salted_join
from hoopledger.operators.sieve import (
    find_duplicate_hashes,
    bloom_split_by_hashes,
    bloom_split_duplicates,
)
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.layouts import BOX_SCORES, ROW_INDEX, Layout

_STAT_FIELDS = [
    f
    for f in BOX_SCORES.fields
    if f.parser in (parse_integer, parse_double) and f.name != "season"
]


def profile_column_types(raw: DataFrame) -> DataFrame:
    """Count the null, integer, decimal and text values in each string column and infer its type."""
    string_cols = [name for name, sql_type in raw.dtypes if sql_type == "string"]
    unpivoted = raw.selectExpr(
        f"posexplode(array({', '.join(f'`{name}`' for name in string_cols)})) AS (position, cell)"
    )
    cell = F.col("cell")
    int_value = F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("bigint"))
    value_type = (
        F.when(cell.isNull(), "null")
        .when(int_value.between(-(2**31), 2**31 - 1), "int")
        .when(int_value.isNotNull(), "bigint")
        .when(cell.rlike(NUMBER_PATTERN), "double")
        .otherwise("string")
    )
    # Most columns have low cardinality, so aggregate first and classify each distinct value once.
    counts = (
        unpivoted.groupBy("position", "cell")
        .count()
        .select("position", value_type.alias("kind"), "count")
    )
    # Placeholder rows keep every column in the report when the table is empty.
    placeholders = raw.sparkSession.range(0, len(string_cols), 1, 1).select(
        F.col("id").cast("int").alias("position")
    )

    def count_by_type(*type_names: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*type_names), F.col("count")).otherwise(0)
        )

    observed_types = [
        F.when(count_by_type(name) > 0, name)
        for name in ("string", "double", "bigint", "int")
    ]
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.lit(string_cols)[F.col("position")].alias("column_name"))
        .agg(
            count_by_type("null").alias("null_cells"),
            count_by_type("int", "bigint").alias("integer_cells"),
            count_by_type("double").alias("decimal_cells"),
            count_by_type("string").alias("text_cells"),
            F.coalesce(*observed_types, F.lit("string")).alias("inferred_type"),
        )
    )


def get_dropped_rows(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw rows dropped by cleaning, with their ``reason`` and, for duplicates, the ``kept_row_idx``."""
    parsed = raw.select(
        F.struct("*").alias("cells"), *layout.typed_columns(), ROW_INDEX
    )
    null_kept_idx = F.lit(None).cast("bigint").alias("kept_row_idx")
    with_reason = parsed.select(
        "cells.*", cleaning.get_drop_reason(layout).alias("reason"), null_kept_idx
    )
    invalid_rows = with_reason.filter(all_not_null("reason"))
    if not layout.key:
        return invalid_rows
    valid_rows = parsed.filter(cleaning.is_valid_row(layout)).select(
        *layout.key, ROW_INDEX, "cells"
    )
    candidates = write_scratch_table(
        bloom_split_duplicates(valid_rows, layout.key).suspects
    )
    candidate_keys = disable_broadcast(candidates.drop("cells"))
    duplicate_keys = find_duplicate_keys(
        candidate_keys, layout.key, F.min(ROW_INDEX).alias("kept_row_idx")
    )
    duplicates = salted_join(
        candidate_keys,
        duplicate_keys,
        layout.key,
        rows_per_key="copies",
        spread_by=ROW_INDEX,
    )
    dropped = duplicates.filter(F.col(ROW_INDEX) > F.col("kept_row_idx"))
    drop_reasons = write_scratch_table(
        dropped.select(ROW_INDEX, F.lit("duplicate").alias("reason"), "kept_row_idx")
    )
    return invalid_rows.unionByName(
        candidates.select("cells.*").join(disable_broadcast(drop_reasons), ROW_INDEX)
    )


def compute_stat_coverage(raw_box_scores: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable values per season and raw statistic, and report their min and max."""
    parsed = raw_box_scores.select(
        *BOX_SCORES.typed_columns("season"),
        *[field.raw for field in _STAT_FIELDS],
        *[field.typed().alias(f"{field.raw}_value") for field in _STAT_FIELDS],
    )
    profiles_sql = ", ".join(
        f"""struct('{raw}' AS column_name, count(*) - count({raw}) AS missing,
                   count({raw}) - count({raw}_value) AS unreadable, count({raw}_value) AS readable,
                   double(min({raw}_value)) AS lowest, double(max({raw}_value)) AS highest)"""
        for raw in (field.raw for field in _STAT_FIELDS)
    )
    season_profiles = parsed.groupBy("season").agg(
        F.expr(f"array({profiles_sql})").alias("profiles")
    )
    return season_profiles.select("season", F.inline("profiles"))


def find_conflicting_lines(
    raw_box_scores: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Find player-games whose played rows conflict after parsing, and list the columns that differ.

    Only candidate duplicates are shuffled, and only once. A hot key with more than ``hot_key_rows`` rows is
    distributed across tasks by its distinct row values, which requires a second shuffle.
    """
    key = ("player_name", "game_id")
    played_rows = cleaning.filter_played_lines(raw_box_scores)
    duplicate_hashes = write_scratch_table(find_duplicate_hashes(played_rows, key))
    candidates = cleaning.typed(
        bloom_split_by_hashes(played_rows, key, duplicate_hashes).suspects, BOX_SCORES
    )
    hot_hashes = duplicate_hashes.filter(F.col("count") > hot_key_rows)
    if hot_hashes.isEmpty():
        return _summarize_conflicts(candidates.repartition(*key), key)
    skewed, non_skewed = bloom_split_by_hashes(candidates, key, hot_hashes)
    return _summarize_conflicts(non_skewed.repartition(*key), key).unionByName(
        _summarize_conflicts(skewed, key)
    )


def _summarize_conflicts(box_scores: DataFrame, key: tuple[str, ...]) -> DataFrame:
    value_cols = [field.name for field in BOX_SCORES.fields if field.name not in key]
    versions = box_scores.groupBy(*key, *value_cols).agg(
        F.count("*").alias("copies"), F.min(ROW_INDEX).alias(ROW_INDEX)
    )
    diff_exprs = [
        F.expr(
            f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in value_cols
    ]
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min(ROW_INDEX).alias("kept_row_idx"),
            F.concat_ws(",", *diff_exprs).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def find_rule_violations(box_scores: DataFrame) -> DataFrame:
    """Return one row per cleaned box score row and violated rule. Checks that evaluate to null are not violations."""
    count_cols = [
        f.name
        for f in _STAT_FIELDS
        if f.parser is parse_integer and f.name != "plus_minus"
    ]
    exceeds_attempts = [
        F.col(f"{shot}_made") > F.col(f"{shot}_attempted")
        for shot in ("fg", "fg3", "ft")
    ]
    # fg3_made is null for seasons before the three-point line was introduced.
    expected_points = (
        2 * F.col("fg_made").cast("bigint")
        + F.coalesce("fg3_made", F.lit(0))
        + F.col("ft_made")
    )
    rules = {
        "missing_key": ~all_not_null("player_name", "game_id", "season", "team"),
        "missing_date": F.col("game_date").isNull(),
        "bad_result": F.col("win_loss").isNull() | ~F.col("win_loss").isin("W", "L"),
        "negative_count": F.least(*count_cols) < 0,
        "made_over_attempted": reduce(operator.or_, exceeds_attempts),
        "points_mismatch": F.col("points") != expected_points,
        "rebounds_mismatch": F.col("rebounds")
        != F.col("off_rebounds").cast("bigint") + F.col("def_rebounds"),
    }
    violated_rule = F.explode(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return box_scores.select(
        "player_name", "game_id", "season", violated_rule.alias("rule_name")
    ).filter(all_not_null("rule_name"))
