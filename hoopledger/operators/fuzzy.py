"""An exact edit-distance join that uses single-character deletion variants as blocking keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.operators.joins import disable_broadcast


def join_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return the distinct string pairs with equal ``keys`` and a Levenshtein ``distance`` of 0 or 1.

    Two such strings become equal after deleting at most one character from each, so an equi-join on the deletion
    variants finds every match. Few strings can share a variant, even for common first or last names.
    """
    right_variants = disable_broadcast(_hash_deletion_variants(right, keys, right_col))
    pairs = _hash_deletion_variants(left, keys, left_col).join(
        right_variants, [*keys, "_variant"]
    )
    distance = F.levenshtein(left_col, right_col, threshold=1)
    return (
        pairs.drop("_variant")
        .distinct()
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )


def _hash_deletion_variants(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Hash every single-character deletion of each string. The position past the end yields the original string."""
    texts = df.select(*keys, text_col).distinct()
    positions = texts.withColumn(
        "_cut", F.explode(F.sequence(F.lit(1), F.length(text_col) + 1))
    )
    return positions.select(
        *keys,
        text_col,
        F.xxhash64(F.overlay(text_col, F.lit(""), "_cut", 1)).alias("_variant"),
    )
