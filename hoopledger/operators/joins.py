"""Null-safe equi-joins and skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.scratch import write_scratch_table

# Keys with more rows than this are salted into buckets of about this size.
HOT_KEY_ROWS = 100_000
# Only the largest keys are salted, to bound the broadcast. Any other key has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare an aggregated or deduplicated DataFrame as the lookup side of a many-to-one join.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle. A side
    grouped by the join keys would reuse its partitioning, sending all rows of a hot key to a single task.
    """
    return lookup.hint("rebalance")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join so that neither side is collected on the driver, regardless of its estimated size.

    Spark estimates from file size, but repeated names or exploded rows can need many times that in memory.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_key: str,
    spread_by: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner, left or semi :func:`null_safe_join`, salting hot keys with a hash of ``spread_by``.

    ``lookup`` has one row per key, and its ``rows_per_key`` column holds that key's row count in ``df``. Only its
    hot-key rows are replicated. It is read more than once, so it should be materialised.
    """
    row_count = F.col(rows_per_key)
    hot_keys = lookup.filter(row_count > hot_key_rows)
    if hot_keys.isEmpty():
        return null_safe_join(df, lookup, keys, how)

    top_hot_keys = hot_keys.orderBy(row_count.desc(), *keys).limit(MAX_HOT_KEYS)
    bucket_counts = F.broadcast(
        top_hot_keys.select(*keys, F.ceil(row_count / hot_key_rows).alias("_slices"))
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side, bucket_counts, keys, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = write_scratch_table(
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
