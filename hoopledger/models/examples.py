"""Deterministic preparation of training data for reproducible model fits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.functions.rounding import stable_mean_sql
from hoopledger.scratch import materialize

_ROWS_PER_PARTITION = 50_000
_MAX_PARTITIONS = 20_000


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on the unique key and ``row_count``.

    MLlib draws random numbers per partition and row position, so a seed alone does not make a fit reproducible.
    """
    num_partitions = min(
        _MAX_PARTITIONS, max(1, math.ceil(row_count / _ROWS_PER_PARTITION))
    )
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def build_feature_vector(means: Mapping[str, float]) -> Column:
    """Assemble the features named in ``means`` into an MLlib vector, imputing nulls with the mean."""
    imputed_sql = ", ".join(
        f"coalesce({name}, {mean!r}D)" for name, mean in means.items()
    )
    return array_to_vector(F.expr(f"array({imputed_sql})"))


@dataclass(frozen=True)
class Examples:
    """Checkpointed ``features`` and ``label`` columns, with the summary statistics needed to fit a model."""

    frame: DataFrame
    count: int
    means: dict[str, float]
    varying: list[str]
    label_mean: float
    label_deviation: float

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key_cols: Sequence[str] | None,
        features: Sequence[str],
        label: str,
    ) -> Examples:
        """Build training data, imputing null features with their mean, or 0 if all null. ``df`` is scanned twice.

        If ``key_cols`` is None, ``df`` must be the checkpointed output of :func:`repartition_deterministically`.
        """
        row_count, label_stddev, label_mean, means, varying_flags = df.selectExpr(
            "count(*)",
            f"stddev_pop(double({label}))",
            f"double(avg(CAST({label} AS decimal(28, 9))))",
            f"array({', '.join(map(stable_mean_sql, features))})",
            f"array({', '.join(f'min({name}) < max({name})' for name in features)})",
        ).first()
        means = {name: mean or 0.0 for name, mean in zip(features, means)}
        ordered_df = (
            df
            if key_cols is None
            else repartition_deterministically(df, key_cols, row_count)
        )
        training_df = ordered_df.select(
            build_feature_vector(means).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        varying_features = [
            name for name, is_varying in zip(features, varying_flags) if is_varying
        ]
        return cls(
            materialize(training_df),
            row_count,
            means,
            varying_features,
            label_mean or 0.0,
            label_stddev or 0.0,
        )
