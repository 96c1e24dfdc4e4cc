"""Deterministic deduplication by key that scales to any number of duplicates per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hoopledger.operators.sieve import find_duplicate_hashes, bloom_split_by_hashes
from hoopledger.scratch import write_scratch_table


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null is treated as a key value.

    Spark plans this as a window group limit, so each task shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def filter_and_deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    condition: Column,
    observation: Observation,
) -> DataFrame:
    """Filter by ``condition`` and keep the first row per key.

    ``observation`` records the input (``seen``), matching (``wanted``) and output (``kept``) row counts.

    ``df`` is evaluated once, only matching rows are staged, and only potential duplicates are shuffled. Each count is
    observed in the final stage of a write, so retried map tasks are not double-counted. If ``keys`` is empty, all
    matching rows are kept.
    """
    counts = F.count("*").alias("seen"), F.count_if(condition).alias("wanted")
    if not keys:
        return df.observe(
            observation, *counts, F.count_if(condition).alias("kept")
        ).filter(condition)

    staging_observation = Observation()
    staged = write_scratch_table(
        df.observe(staging_observation, *counts).filter(condition), dense=True
    )
    candidates, unique_rows = bloom_split_by_hashes(
        staged, keys, find_duplicate_hashes(staged, keys)
    )
    payload = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = (
        candidates.groupBy(*keys)
        .agg(F.min_by(payload, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )
    staging_counts = [
        F.lit(count).alias(name) for name, count in staging_observation.get.items()
    ]
    return unique_rows.unionByName(deduplicated).observe(
        observation, *staging_counts, F.count("*").alias("kept")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return a scratch table of duplicate keys with their row count (``copies``) and any ``aggregates``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"), *aggregates)
    return write_scratch_table(key_counts.filter(F.col("copies") > 1))
