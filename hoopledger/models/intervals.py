"""Salary prediction intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.views import STINT_KEY
from hoopledger.models.examples import Examples
from hoopledger.models.linear import fit_linear
from hoopledger.models.salary import FEATURES
from hoopledger.operators.ranking import compute_distribution, quantile


def predict_salary_intervals(
    df: DataFrame, lower_quantile: float = 0.1, upper_quantile: float = 0.9
) -> DataFrame:
    """Predict a salary interval from each stint's features, and classify its salary as under, fair or over.

    Salary variance grows with salary, but is roughly constant after a fourth-root transform. A linear model predicts
    the transformed salary, and the exact quantiles of its training residuals define the interval around the prediction.
    """
    transformed_df = df.withColumn("root", F.pow("salary", 0.25))
    training_df = transformed_df.filter(~F.col("held_out"))
    model = fit_linear(Examples.prepare(training_df, STINT_KEY, FEATURES, "root"))
    residuals_df = model.predict(training_df, "expected").withColumn(
        "miss", F.col("root") - F.col("expected")
    )
    offsets_df = compute_distribution(residuals_df, ["held_out"], "miss").agg(
        quantile("miss", lower_quantile), quantile("miss", upper_quantile)
    )

    def compute_bound(offset: float | None) -> Column:
        return F.round(
            F.pow(F.greatest(F.col("expected") + (offset or 0.0), F.lit(0.0)), 4), 2
        )

    is_underpaid = F.col("salary") < F.col("low_salary")
    is_overpaid = F.col("salary") > F.col("high_salary")
    pay_category = (
        F.when(is_underpaid, "under").when(is_overpaid, "over").otherwise("fair")
    )
    return (
        model.predict(transformed_df, "expected")
        .withColumns(
            dict(
                zip(
                    ("low_salary", "high_salary"),
                    map(compute_bound, offsets_df.first()),
                )
            )
        )
        .select(
            *STINT_KEY,
            "salary",
            "held_out",
            "low_salary",
            "high_salary",
            pay_category.alias("verdict"),
        )
    )
