"""Least-squares regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.models.examples import Examples

MAX_ITERATIONS = 20
# Added to the diagonal of the standardised normal equations, so that they can be solved directly even if features
# are collinear. It is far too small to act as a regularisation penalty.
_JITTER = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights in label units per feature unit, and the training means used to impute null features."""

    training_rows: int
    label_mean: float
    means: dict[str, float]
    weights: dict[str, float]

    @property
    def intercept(self) -> float:
        return self.label_mean - sum(
            weight * self.means[name] for name, weight in self.weights.items()
        )

    def contribution_sql(self, feature: str) -> str:
        """Return SQL for the contribution of ``feature`` to a row's prediction, relative to the mean label."""
        return f"coalesce({self.weights[feature]!r}D * ({feature} - ({self.means[feature]!r}D)), 0D)"

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction to ``df`` as ``output_col``. Return no rows if the model had no training data."""
        prediction_sql = " + ".join(
            [f"{self.label_mean!r}D", *map(self.contribution_sql, self.weights)]
        )
        return df.withColumn(output_col, F.expr(prediction_sql)).filter(
            F.lit(self.training_rows > 0)
        )


def fit_linear(examples: Examples) -> LinearModel:
    """Fit a linear regression with an intercept. Constant features get weight 0."""
    weights = dict.fromkeys(examples.means, 0.0)
    if examples.varying and examples.label_deviation:
        varying_indices = [list(weights).index(name) for name in examples.varying]
        sliced_df = VectorSlicer(
            inputCol="features", outputCol="varying", indices=varying_indices
        ).transform(examples.frame)
        regression = LinearRegression(
            featuresCol="varying",
            solver="normal",
            maxIter=MAX_ITERATIONS,
            regParam=_JITTER * examples.label_deviation,
        )
        weights.update(
            zip(
                examples.varying,
                regression.fit(sliced_df).coefficients.toArray().tolist(),
            )
        )
    return LinearModel(examples.count, examples.label_mean, examples.means, weights)
