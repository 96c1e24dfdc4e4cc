"""Exact ranks, quantiles and top-N selection within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.operators.ordered import OrderedBlocks

RANK_COUNT_COLUMNS = ("below", "ties", "size")


def with_rank_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add counts that rank each row's ``value_col`` among the non-null values of its group.

    ``below`` counts lower values, ``ties`` equal values (including the row itself) and ``size`` all values. Any rank
    type can be derived from these three. They are not meaningful for rows with a null value.
    """
    # Use a hash as a tiebreaker so that a large run of equal values can be split across blocks.
    prepared = df.withColumns(
        {"_known": F.col(value_col).isNotNull(), "_spread": F.xxhash64(*df.columns)}
    )
    one = F.lit(1)
    counted = (
        OrderedBlocks.cut(prepared, [*keys, "_known"], [value_col, "_spread"])
        .with_running(sums_before={"_earlier": one}, totals={"size": one})
        .subdivide()
        .with_running(sums_before={"_earlier_ties": one}, totals={"ties": one})
    )
    return (
        counted.rows()
        .withColumn("below", F.col("_earlier") - F.col("_earlier_ties"))
        .select(*df.columns, *RANK_COUNT_COLUMNS)
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    highest_first: bool,
) -> DataFrame:
    """Add the competition rank (1, 2, 2, 4) of ``value_col`` within each group. Null values get a null rank."""
    num_preceding = (
        F.col("size") - F.col("below") - F.col("ties")
        if highest_first
        else F.col("below")
    )
    rank = F.when(F.col(value_col).isNotNull(), (num_preceding + 1).cast("int"))
    return with_rank_counts(df, keys, value_col).select(
        *df.columns, rank.alias(rank_col)
    )


def with_mean_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add the ascending rank of ``value_col``, assigning tied values their average rank (1, 2.5, 2.5, 4)."""
    rank = F.when(
        F.col(value_col).isNotNull(), F.col("below") + (F.col("ties") + 1) / 2
    )
    return with_rank_counts(df, keys, value_col).select(
        *df.columns, rank.alias(rank_col)
    )


def filter_top_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str, max_rank: int
) -> DataFrame:
    """Return the rows ranked up to ``max_rank`` in each group by descending ``value_col``, including all ties.

    Spark plans this as a window group limit, so each task shuffles only its local top-ranked rows.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value_col)))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= max_rank)


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with the counts described in :func:`with_rank_counts`."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
    )
    blocks = OrderedBlocks.cut(counts, keys, [value_col])
    return blocks.with_running(
        sums_before={"below": F.col("ties")}, totals={"size": F.col("ties")}
    ).rows()


def quantile(value_col: str, probability: float) -> Column:
    """Build an exact, linearly interpolated quantile aggregate over the output of :func:`compute_distribution`."""
    position = probability * (F.col("size") - 1)
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value_col))).cast(
        "double"
    )
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def gini(value_col: str) -> Column:
    """Build a Gini coefficient aggregate over the output of :func:`compute_distribution`. Values must be positive.

    In the sum of pairwise differences, each value is added once per lower value and subtracted once per higher
    value, so no self-join is needed.
    """
    weighted_value = F.col(value_col).cast("double") * F.col("ties")
    above = F.col("size") - F.col("below") - F.col("ties")
    return F.sum(weighted_value * (F.col("below") - above)) / (
        F.max("size") * F.sum(weighted_value)
    )
