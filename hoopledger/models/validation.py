"""Out-of-sample validation of the salary models on held-out seasons."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hoopledger.analytics.views import STINT_KEY
from hoopledger.models.boosting import BoostingSettings, fit_boosted
from hoopledger.models.examples import Examples
from hoopledger.models.salary import FEATURES, PREDICTION_COLUMN
from hoopledger.session import run_concurrently
from hoopledger.sources.frames import create_local_df

BACKTEST_MIN_ROWS = 30

# Terms of the Gram matrix (sums of pairwise products): the features, the label, and a constant for the row count.
_TERMS = [*[f"coalesce({name}, 0D)" for name in FEATURES], "double(salary)", "1D"]
_LABEL, _CONSTANT = -2, -1
_UPPER_TRIANGLE = np.triu_indices(len(_TERMS))
_ROUNDING_TOLERANCE = 1e-12


def backtest_linear(df: DataFrame, min_rows: int = BACKTEST_MIN_ROWS) -> DataFrame:
    """Score each season with a least-squares fit on all earlier seasons, using their mean salary as the baseline.

    One pass collects per-season Gram matrices, whose running totals determine every fit. A second pass scores all
    seasons. ``df`` is therefore read twice in total rather than twice per season.
    """
    products = ", ".join(
        f"sum({_TERMS[i]} * {_TERMS[j]})" for i, j in zip(*_UPPER_TRIANGLE)
    )
    missing = F.array(*[F.isnull(name) for name in FEATURES]).alias("missing")
    # Collects one row per season and missing-feature pattern, regardless of the number of stints.
    season_sums = (
        df.groupBy("season", missing)
        .agg(F.expr(f"array({products})").alias("products"))
        .collect()
    )
    coefficients = create_local_df(
        df.sparkSession,
        _fit_expanding_window(season_sums, min_rows),
        "season int, train_rows bigint, mean_salary double, means array<double>, weights array<double>",
    )
    contributions = [
        f"coalesce(weights[{i}] * ({name} - means[{i}]), 0D)"
        for i, name in enumerate(FEATURES)
    ]
    baseline_error = F.col("salary") - F.col("mean_salary")
    error = baseline_error - F.expr(" + ".join(contributions))
    return (
        df.join(coefficients, "season")
        .groupBy("season", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.sqrt(F.avg(F.pow(error, 2))).alias("root_mean_squared_error"),
            F.avg(F.abs(baseline_error)).alias("baseline_error"),
        )
    )


def _fit_expanding_window(season_sums: list[Row], min_rows: int) -> Iterator[tuple]:
    gram_by_pattern = defaultdict(lambda: np.zeros((len(_TERMS), len(_TERMS))))
    for season, pattern_rows in groupby(
        sorted(season_sums), key=lambda row: row.season
    ):
        count = int(
            sum(gram[_CONSTANT, _CONSTANT] for gram in gram_by_pattern.values())
        )
        if count >= max(min_rows, 1):
            yield season, count, *_solve_least_squares(
                _impute_feature_means(gram_by_pattern) / count
            )
        for row in pattern_rows:
            gram = np.zeros((len(_TERMS), len(_TERMS)))
            gram[_UPPER_TRIANGLE] = gram.T[_UPPER_TRIANGLE] = row.products
            gram_by_pattern[tuple(row.missing)] += gram


def _impute_feature_means(
    gram_by_pattern: dict[tuple[bool, ...], np.ndarray],
) -> np.ndarray:
    """Return the combined Gram matrix with missing features imputed by their means.

    Missing features were summed as 0, so imputation adds a multiple of the constant term to each.
    """
    totals = sum(gram[_CONSTANT, :_LABEL] for gram in gram_by_pattern.values())
    counts = sum(
        gram[_CONSTANT, _CONSTANT] * ~np.array(missing)
        for missing, gram in gram_by_pattern.items()
    )
    means = totals / np.maximum(counts, 1)
    imputed_gram = np.zeros((len(_TERMS), len(_TERMS)))
    for missing, gram in gram_by_pattern.items():
        transform = np.eye(len(_TERMS))
        transform[_CONSTANT, :_LABEL] = means * missing
        imputed_gram += transform.T @ gram @ transform
    return imputed_gram


def _solve_least_squares(
    mean_products: np.ndarray,
) -> tuple[float, list[float], list[float]]:
    """Return the label mean, feature means and weights. Zero-variance features get a weight of 0."""
    means = mean_products[_CONSTANT]
    covariance = mean_products - np.outer(means, means)
    variance = covariance.diagonal()[:_LABEL]
    has_variance = variance > _ROUNDING_TOLERANCE * mean_products.diagonal()[:_LABEL]
    scale = has_variance / np.sqrt(np.where(has_variance, variance, 1))
    correlation = covariance[:_LABEL, :_LABEL] * np.outer(scale, scale)
    weights = (
        scale
        * np.linalg.lstsq(
            correlation, scale * covariance[:_LABEL, _LABEL], rcond=_ROUNDING_TOLERANCE
        )[0]
    )
    return float(means[_LABEL]), means[:_LABEL].tolist(), weights.tolist()


def tune_depth(
    df: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
    folds: int = 3,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Cross-validate the boosted model's tree depth, with folds grouped by season. All fits run concurrently.

    ``is_best`` marks the depth with the lowest absolute error across all folds; ties go to the smaller depth.
    """
    spark = df.sparkSession
    fold_col = F.pmod("season", F.lit(folds))
    sizes = dict(df.groupBy(fold_col).count().collect())
    fold_ids = sorted(sizes) if len(sizes) > 1 else []

    def prepare_fold(fold: int) -> Examples:
        return Examples.prepare(
            df.filter(fold_col != fold), STINT_KEY, FEATURES, "salary"
        )

    training_data = dict(zip(fold_ids, run_concurrently(spark, prepare_fold, fold_ids)))

    def evaluate_trial(trial: tuple[int, int]) -> Row:
        depth, fold = trial
        model = fit_boosted(training_data[fold], replace(settings, max_depth=depth))
        predictions = (F.col(PREDICTION_COLUMN), F.lit(model.label_mean))
        scored = model.predict(df.filter(fold_col == fold), PREDICTION_COLUMN)
        # Decimal sums are order-independent, so the reported errors are exactly reproducible.
        return scored.agg(
            *[
                F.avg(F.abs(F.col("salary") - pred).cast("decimal(28,6)"))
                for pred in predictions
            ]
        ).first()

    trials = list(product(depths, fold_ids))
    errors = dict(zip(trials, run_concurrently(spark, evaluate_trial, trials)))
    best_depth = min(
        depths,
        key=lambda depth: (
            sum(errors[depth, fold][0] * sizes[fold] for fold in fold_ids),
            depth,
        ),
    )
    report = [
        (
            depth,
            fold,
            training_data[fold].count,
            sizes[fold],
            *map(float, errors[depth, fold]),
            depth == best_depth,
        )
        for depth, fold in trials
    ]
    return create_local_df(
        spark,
        report,
        "max_depth int, fold int, train_rows bigint, test_rows bigint,"
        " mean_absolute_error double, baseline_error double, is_best boolean",
    )
