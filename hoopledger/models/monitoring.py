"""Salary model monitoring: segment bias and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.functions.measures import floor_to_multiple, decade, safe_divide
from hoopledger.models.salary import FEATURES, PREDICTION_COLUMN
from hoopledger.models.store import Model

AGE_BAND_YEARS = 4
ROLE_BAND_MINUTES = 10


def bias_by_segment(df: DataFrame, model: Model) -> DataFrame:
    """Compute the mean held-out overpay per decade, age band and minutes band, each identified by ``band_start``.

    A mean several standard errors from zero indicates pay that the features do not explain, such as league-wide
    salary growth. This biases the overpaid and best-value rankings toward that segment.
    """
    bands = {
        "decade": decade(F.col("season")),
        "age": floor_to_multiple(F.col("age"), AGE_BAND_YEARS),
        "mpg": floor_to_multiple(F.col("mpg").try_cast("int"), ROLE_BAND_MINUTES),
    }
    segments = [
        F.struct(F.lit(name).alias("segment"), start.alias("band_start"))
        for name, start in bands.items()
    ]
    overpay = F.col("salary") - F.col(PREDICTION_COLUMN)
    return (
        model.predict(df.filter("held_out"), PREDICTION_COLUMN)
        .select(F.inline(F.array(*segments)), "salary", PREDICTION_COLUMN)
        .groupBy("segment", "band_start")
        .agg(
            F.count("*").alias("stints"),
            F.avg("salary").alias("mean_salary"),
            F.avg(overpay).alias("mean_overpay"),
            (F.stddev_samp(overpay) / F.sqrt(F.count("*"))).alias("standard_error"),
        )
    )


def feature_drift(df: DataFrame) -> DataFrame:
    """Compare each season's feature and salary means against a baseline of all earlier seasons.

    ``shift`` is the difference in baseline standard deviations, or null if the baseline has no variance.
    """
    monitored_cols = [*FEATURES, "salary"]
    value = F.col("value")
    season_stats_df = (
        df.unpivot("season", monitored_cols, "feature", "value")
        .groupBy("season", "feature")
        .agg(
            F.count(value).alias("known_rows"),
            F.count_if(value.isNull()).alias("missing_rows"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    # One row per feature and season, so the number of seasons bounds the window partition size.
    baseline_window = (
        Window.partitionBy("feature")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count, total, sum_squares = (
        F.sum(name).over(baseline_window) for name in ("known_rows", "total", "squares")
    )
    season_mean = safe_divide(F.col("total"), F.col("known_rows"))
    baseline_mean = safe_divide(total, count)
    has_variance = F.min("lowest").over(baseline_window) < F.max("highest").over(
        baseline_window
    )
    baseline_stddev = F.sqrt(
        F.greatest(
            safe_divide(sum_squares, count) - baseline_mean * baseline_mean, F.lit(0.0)
        )
    )
    return season_stats_df.select(
        "season",
        "feature",
        "known_rows",
        "missing_rows",
        season_mean.alias("season_mean"),
        baseline_mean.alias("earlier_mean"),
        F.when(
            has_variance, safe_divide(season_mean - baseline_mean, baseline_stddev)
        ).alias("shift"),
    )
