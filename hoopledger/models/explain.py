"""Salary model explainability: weights, feature contributions and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics.views import STINT_KEY
from hoopledger.models.linear import LinearModel
from hoopledger.models.salary import FEATURES, PREDICTION_COLUMN
from hoopledger.models.store import Model
from hoopledger.sources.frames import create_local_df


def linear_weights(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the intercept and each feature's weight in dollars per unit, ranked by descending magnitude."""
    weights = (
        {**model.weights, "intercept": model.intercept} if model.training_rows else {}
    )
    ranked_names = sorted(weights, key=lambda name: (-abs(weights[name]), name))
    rows = [
        (name, weights[name], rank) for rank, name in enumerate(ranked_names, start=1)
    ]
    return create_local_df(spark, rows, "feature string, weight double, place int")


def linear_contributions(df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each feature's dollar contribution to each stint's prediction, relative to the mean training salary."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, double({name}) AS feature_value, {model.contribution_sql(name)} AS contribution)"
        for name in FEATURES
    )
    base_salary = F.lit(model.label_mean).alias("base_salary")
    return model.predict(df, PREDICTION_COLUMN).select(
        *STINT_KEY, F.expr(f"inline(array({structs_sql}))"), base_salary
    )


def feature_importance(df: DataFrame, model: Model) -> DataFrame:
    """Rank the features by the increase in held-out mean squared error when each one is ablated.

    An ablated feature is replaced with its training mean. ``importance`` is its share of all positive increases.
    """
    trials_df = df.filter("held_out").withColumn(
        "withheld", F.explode(F.lit(["", *FEATURES]))
    )
    ablated_df = trials_df.withColumns(
        {name: F.when(F.col("withheld") != name, F.col(name)) for name in FEATURES}
    )
    error = F.col("salary") - F.col(PREDICTION_COLUMN)
    mse_by_feature = dict(
        model.predict(ablated_df, PREDICTION_COLUMN)
        .groupBy("withheld")
        .agg(F.avg(error * error))
        .collect()
    )

    mse_increase = {
        name: mse_by_feature[name] - mse_by_feature[""]
        for name in FEATURES
        if mse_by_feature
    }
    total = sum(max(value, 0.0) for value in mse_increase.values()) or 1.0
    ranked_names = sorted(mse_increase, key=lambda name: (-mse_increase[name], name))
    rows = [
        (name, max(mse_increase[name], 0.0) / total, mse_increase[name], rank)
        for rank, name in enumerate(ranked_names, start=1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, importance double, added_squared_error double, place int",
    )
