"""Predict inflation-adjusted salary from a stint's statistics, and rank players by actual versus predicted pay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.views import STINT_KEY
from hoopledger.functions.measures import overpay_amount, overpay_pct, safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.models.boosting import fit_boosted
from hoopledger.models.examples import Examples
from hoopledger.models.linear import fit_linear
from hoopledger.models.store import Model, ModelStore
from hoopledger.operators.joins import union_all
from hoopledger.operators.ranking import compute_distribution, quantile, with_rank
from hoopledger.scratch import materialize
from hoopledger.session import run_concurrently
from hoopledger.sources.frames import create_local_df

# Input features shared by both salary models.
FEATURES = (
    "age",
    "games_played",
    "mpg",
    "ppg",
    "rpg",
    "apg",
    "spg",
    "bpg",
    "fg_pct",
    "fg3_pct",
    "efg_pct",
)
REQUIRED_FEATURES = ("fg_pct", "fg3_pct", "efg_pct")
PREDICTION_COLUMN = "predicted_salary"
PREDICTIONS_TABLE = "salary_predictions"

LINEAR_MODEL_NAME = "linear_salary"
BOOSTED_MODEL_NAME = "boosted_salary"
MODEL_DISPLAY_NAMES = {
    LINEAR_MODEL_NAME: "Linear Regression",
    BOOSTED_MODEL_NAME: "Boosted Trees",
}
_TRAINERS = {LINEAR_MODEL_NAME: fit_linear, BOOSTED_MODEL_NAME: fit_boosted}

HELD_OUT_PERCENT = 20
FIRST_RANKING_SEASON = 2015
RANKING_SIZE = 20
_RANKING_SORT_ORDERS = {
    "most_overpaid": F.desc_nulls_last,
    "best_value": F.asc_nulls_last,
}


def build_model_dataset(paid_stints: DataFrame) -> DataFrame:
    """Select the features, label and ``held_out`` flag for stints with no null shooting percentages.

    The train/test split hashes player name and season, so it is stable as data is added. It also keeps a traded
    player's stints, which share one salary, in the same split.
    """
    is_held_out = (
        F.pmod(F.xxhash64("player_name", "season"), F.lit(100)) < HELD_OUT_PERCENT
    )
    complete_df = paid_stints.filter(all_not_null(*REQUIRED_FEATURES))
    return complete_df.select(
        *STINT_KEY, *FEATURES, "salary", is_held_out.alias("held_out")
    )


def train(rows: DataFrame, store: ModelStore, *names: str) -> None:
    """Fit the named models on the training split of :func:`build_model_dataset`, and save them to ``store``."""
    examples = Examples.prepare(
        rows.filter(~F.col("held_out")), STINT_KEY, FEATURES, "salary"
    )
    run_concurrently(
        store.spark, lambda name: store.save(name, _TRAINERS[name](examples)), names
    )


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Return the actual and predicted salary for each stint."""
    return model.predict(rows, PREDICTION_COLUMN).select(
        *STINT_KEY, "salary", "held_out", PREDICTION_COLUMN
    )


def evaluate(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Evaluate the models on the held-out rows, returning one row of metrics per model."""
    held_out_df = rows.filter("held_out")
    models = {
        MODEL_DISPLAY_NAMES.get(name, name): model for name, model in models.items()
    }
    scored_df = union_all(
        score(held_out_df, model).withColumn("model", F.lit(name))
        for name, model in models.items()
    )
    model_names_df = create_local_df(
        rows.sparkSession, [(name,) for name in models], "model string"
    )
    return model_names_df.join(
        regression_metrics(materialize(scored_df)), "model", "left"
    ).fillna({"eval_rows": 0})


def regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute regression metrics per ``model``. R-squared and explained variance are null if salary is constant."""
    error = F.col("salary") - F.col(PREDICTION_COLUMN)
    log_error = F.log1p("salary") - F.log1p(F.greatest(PREDICTION_COLUMN, F.lit(0.0)))
    variance = F.when(F.min("salary") < F.max("salary"), F.var_pop("salary"))
    r2_score = 1 - safe_divide(F.avg(error * error), variance)
    metrics_df = scored_df.groupBy("model").agg(
        F.count("*").alias("eval_rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error * error).alias("mean_squared_error"),
        F.avg(log_error * log_error).alias("mean_squared_log_error"),
        r2_score.alias("r2_score"),
        # Explained variance is R-squared after subtracting the mean error from the residuals.
        F.when(
            variance > 0, F.greatest(r2_score, 1 - F.var_pop(error) / variance)
        ).alias("explained_variance"),
    )
    error_distribution_df = compute_distribution(
        scored_df.select("model", F.abs(error).alias("miss")), ["model"], "miss"
    )
    medians_df = error_distribution_df.groupBy("model").agg(
        quantile("miss", 0.5).alias("median_absolute_error")
    )
    return metrics_df.join(medians_df, "model").select(
        *metrics_df.columns[:-2], "median_absolute_error", *metrics_df.columns[-2:]
    )


def predictions(rows: DataFrame, model: Model, *kept: str) -> DataFrame:
    """Return each stint's predicted salary and overpay in dollars and percent, passing through the ``kept`` columns."""
    actual = F.col("salary")
    predicted = F.col(PREDICTION_COLUMN)
    return model.predict(rows, PREDICTION_COLUMN).select(
        *("player_name", "season", "ppg", "rpg", "apg", "age"),
        actual.alias("actual_salary"),
        predicted,
        overpay_amount(actual, predicted).alias("overpay_amount"),
        overpay_pct(actual, predicted).alias("overpay_pct"),
        *kept,
    )


def rank_predictions(
    predictions_df: DataFrame,
    list_name: str,
    start_season: int = FIRST_RANKING_SEASON,
    length: int = RANKING_SIZE,
) -> DataFrame:
    """Return the top ``most_overpaid`` or ``best_value`` :func:`predictions` from ``start_season`` on, in rank order."""
    return (
        predictions_df.filter(F.col("season") >= start_season)
        .orderBy(*_get_ranking_order(predictions_df, list_name))
        .limit(length)
    )


def build_combined_rankings(predictions_df: DataFrame) -> DataFrame:
    """Union both rankings into one DataFrame, with ``list_name`` and ``place`` columns."""

    def build_ranking(list_name: str) -> DataFrame:
        # The window runs after the limit, so it only processes the top rows of one ranking.
        rank = F.row_number().over(
            Window.partitionBy("list_name").orderBy(
                *_get_ranking_order(predictions_df, list_name)
            )
        )
        ranking_df = rank_predictions(predictions_df, list_name).withColumn(
            "list_name", F.lit(list_name)
        )
        return ranking_df.select(
            "list_name", rank.alias("place"), *predictions_df.columns
        )

    return union_all(map(build_ranking, _RANKING_SORT_ORDERS))


def _get_ranking_order(predictions_df: DataFrame, list_name: str) -> list[Column]:
    return [
        _RANKING_SORT_ORDERS[list_name]("overpay_amount"),
        *map(F.asc_nulls_last, predictions_df.columns),
    ]


def team_overpay(scored_df: DataFrame) -> DataFrame:
    """Aggregate actual and predicted pay per season and team, and rank each season's teams by total overpay."""
    team_totals_df = scored_df.groupBy("season", "team").agg(
        F.count("*").alias("stints"),
        F.sum("salary").alias("actual_total"),
        F.sum(PREDICTION_COLUMN).alias("predicted_total"),
        (F.sum("salary") - F.sum(PREDICTION_COLUMN)).alias("overpay_total"),
        F.count_if(F.col("salary") > F.col(PREDICTION_COLUMN)).alias("overpaid_stints"),
    )
    return with_rank(
        team_totals_df, ["season"], "overpay_total", "overpay_rank", highest_first=True
    )
