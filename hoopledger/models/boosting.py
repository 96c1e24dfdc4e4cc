"""Gradient boosting with squared error loss, using a small random forest as the base learner (Friedman, 2002).

MLlib's ``GBTRegressor`` fits a single tree per stage. Averaging several trees, each trained on its own row
subsample, reduces the variance of each stage, and MLlib trains them all in the same passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.models.examples import Examples, build_feature_vector
from hoopledger.scratch import materialize

# Residuals are quantised to integers, in steps of about this fraction of the mean label. Integer sums are
# order-independent, so task completion order cannot affect which split is chosen.
_RESIDUAL_RESOLUTION = 2**-12


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree uses its own row ``subsample``, and contributes nothing if that is empty."""

    stages: int = 20
    learning_rate: float = 0.3
    trees_per_stage: int = 5
    max_depth: int = 6
    subsample: float = 0.8
    min_leaf_rows: int = 5
    seed: int = 0


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model that predicts ``label_mean`` plus the residual estimated by the tree ``ensemble``."""

    training_rows: int
    label_mean: float
    means: dict[str, float]
    ensemble: GBTRegressionModel | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to ``df`` as ``output_col``. Returns no rows if the training set was empty."""
        if self.ensemble is None:
            return df.withColumn(output_col, F.lit(self.label_mean)).filter(
                F.lit(self.training_rows > 0)
            )
        predictions = self.ensemble.transform(
            df.withColumn("features", build_feature_vector(self.means))
        )
        return predictions.select(
            *df.columns, (self.label_mean + F.col("prediction")).alias(output_col)
        )


def fit_boosted(
    examples: Examples, settings: BoostingSettings = BoostingSettings()
) -> BoostedModel:
    """Fit each stage to the residuals of the previous stages, starting from the label mean. Assumes positive labels."""
    residual_scale = 2.0 ** math.frexp(examples.label_mean * _RESIDUAL_RESOLUTION)[1]
    running_prediction = F.col("explained")
    stage_weight = settings.learning_rate * residual_scale
    df = examples.frame.withColumn("explained", F.lit(examples.label_mean))
    trees = []
    for stage in range(settings.stages if examples.count else 0):
        regressor = RandomForestRegressor(
            labelCol="residual",
            numTrees=settings.trees_per_stage,
            maxDepth=settings.max_depth,
            subsamplingRate=settings.subsample,
            bootstrap=False,
            featureSubsetStrategy="all",
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed + 1_000_003 * stage,
        )
        # Materialize the running prediction to avoid re-evaluating the trees from earlier stages.
        df = materialize(
            df.withColumn(
                "residual",
                F.rint((F.col("label") - running_prediction) / residual_scale),
            )
        )
        forest = regressor.fit(df)
        if forest.totalNumNodes == settings.trees_per_stage:
            # Stop early: no tree found a split, so this and later stages would only add sampling noise.
            break
        df = forest.transform(df).withColumn(
            "explained", running_prediction + stage_weight * F.col("prediction")
        )
        df = df.drop("prediction")
        trees = trees + forest.trees
    ensemble = (
        _build_ensemble(df.sparkSession, trees, stage_weight / settings.trees_per_stage)
        if trees
        else None
    )
    return BoostedModel(examples.count, examples.label_mean, examples.means, ensemble)


def _build_ensemble(
    spark: SparkSession, trees: Sequence[DecisionTreeRegressionModel], weight: float
) -> GBTRegressionModel:
    """Build an MLlib model that sums the weighted trees. Uses Py4J, as the public constructor has no Python wrapper."""
    gateway = spark.sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, tree in enumerate(trees):
        java_trees[index], java_weights[index] = tree._java_obj, weight
    return GBTRegressionModel(
        regression.GBTRegressionModel("boosted_forests", java_trees, java_weights)
    )
