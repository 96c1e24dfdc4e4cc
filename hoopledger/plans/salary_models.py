"""Training, evaluation and inference jobs for the salary models.

The two training jobs overwrite the saved model and drop its stale predictions. Other jobs load the model from the
output directory, training it first only if it is missing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.models import (
    explain,
    intervals,
    monitoring,
    salary,
    similarity,
    validation,
)
from hoopledger.models.store import Model, ModelStore
from hoopledger.plans import inputs
from hoopledger.scratch import materialize
from hoopledger.sources import catalog
from hoopledger.workspace import Workspace


class SalaryModels:
    """Provides the model dataset built from ``data_dir`` and the models saved in ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.data_dir = data_dir
        self.workspace = Workspace(spark, out_dir)
        self.store = ModelStore(spark, self.workspace.path("models"))

    @cached_property
    def rows(self) -> DataFrame:
        return materialize(salary_model_split(self.workspace.spark, self.data_dir))

    def retrain(self, name: str) -> Model:
        if name == salary.BOOSTED_MODEL_NAME:
            catalog.drop_table(
                self.workspace.spark,
                f"{self.workspace.namespace()}.{salary.PREDICTIONS_TABLE}",
            )
        salary.train(self.rows, self.store, name)
        return self.store.load(name)

    def get(self, name: str) -> Model:
        return self.get_all(name)[name]

    def get_all(self, *names: str) -> dict[str, Model]:
        if missing_names := [name for name in names if name not in self.store]:
            salary.train(self.rows, self.store, *missing_names)
        return {name: self.store.load(name) for name in names}

    def replace_predictions(self) -> DataFrame:
        """Create or replace the table ``salary_predictions`` from the boosted model, and return it."""
        predictions_df = salary.predictions(
            self.rows, self.get(salary.BOOSTED_MODEL_NAME)
        )
        return catalog.replace_table(
            predictions_df, self.workspace.namespace(), salary.PREDICTIONS_TABLE
        )

    def stored_predictions(self) -> DataFrame:
        """The table ``salary_predictions``, which is created first only if the catalog lacks it."""
        spark = self.workspace.spark
        table_name = f"{self.workspace.namespace()}.{salary.PREDICTIONS_TABLE}"
        return (
            spark.table(table_name)
            if spark.catalog.tableExists(table_name)
            else self.replace_predictions()
        )


def salary_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular players' stints with their statistics and inflation-adjusted salaries."""
    return inputs.read_paid_stints(spark, data_dir).drop("team")


def salary_model_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the salary model dataset with eleven features, the label and a 20% holdout split."""
    return salary.build_model_dataset(inputs.read_paid_stints(spark, data_dir))


def train_linear_salary_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the least-squares salary model, then score the full dataset with the saved model."""
    models = SalaryModels(spark, data_dir, out_dir)
    return salary.score(models.rows, models.retrain(salary.LINEAR_MODEL_NAME))


def train_boosted_salary_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the boosted-tree salary model, then score the full dataset with the saved model."""
    models = SalaryModels(spark, data_dir, out_dir)
    return salary.score(models.rows, models.retrain(salary.BOOSTED_MODEL_NAME))


def compare_salary_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the error metrics of both salary models on the holdout set."""
    models = SalaryModels(spark, data_dir, out_dir)
    return salary.evaluate(
        models.rows, models.get_all(salary.LINEAR_MODEL_NAME, salary.BOOSTED_MODEL_NAME)
    )


def linear_model_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the linear model's coefficients in dollars per feature unit, sorted by descending magnitude."""
    return explain.linear_weights(
        spark, SalaryModels(spark, data_dir, out_dir).get(salary.LINEAR_MODEL_NAME)
    )


def explain_linear_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decompose each linear prediction into per-feature contributions in dollars."""
    models = SalaryModels(spark, data_dir, out_dir)
    return explain.linear_contributions(
        models.rows, models.get(salary.LINEAR_MODEL_NAME)
    )


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by how much the boosted model's error increases without each one."""
    models = SalaryModels(spark, data_dir, out_dir)
    return explain.feature_importance(
        models.rows, models.get(salary.BOOSTED_MODEL_NAME)
    )


def salary_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each stint's predicted salary and overpay, and return them by descending overpay percentage."""
    return (
        SalaryModels(spark, data_dir, out_dir)
        .replace_predictions()
        .orderBy(F.desc_nulls_last("overpay_pct"))
    )


def most_overpaid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the twenty most overpaid stints since 2015, relative to the boosted model's predictions."""
    return salary.rank_predictions(
        SalaryModels(spark, data_dir, out_dir).stored_predictions(), "most_overpaid"
    )


def best_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the twenty most underpaid stints since 2015, relative to the boosted model's predictions."""
    return salary.rank_predictions(
        SalaryModels(spark, data_dir, out_dir).stored_predictions(), "best_value"
    )


def team_overpay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare actual salaries with the boosted model's predictions by team and season."""
    models = SalaryModels(spark, data_dir, out_dir)
    return salary.team_overpay(
        salary.score(models.rows, models.get(salary.BOOSTED_MODEL_NAME))
    )


def salary_model_bias(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the boosted model's bias by age, decade and role on the holdout set."""
    models = SalaryModels(spark, data_dir, out_dir)
    return monitoring.bias_by_segment(
        models.rows, models.get(salary.BOOSTED_MODEL_NAME)
    )


def salary_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each season's feature and salary drift from all prior seasons, as a signal for retraining."""
    return monitoring.feature_drift(salary_model_split(spark, data_dir))


def salary_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a prediction interval for each stint and flag its salary as under, within or over the interval."""
    return intervals.predict_salary_intervals(
        materialize(salary_model_split(spark, data_dir))
    )


def salary_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, reporting each season's error when trained only on prior seasons."""
    return validation.backtest_linear(materialize(salary_model_split(spark, data_dir)))


def tune_boosted_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boosted model's cross-validation error at tree depths 2, 4 and 6, and flag the best depth."""
    return validation.tune_depth(materialize(salary_model_split(spark, data_dir)))


def comparable_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stint's five nearest neighbors among other players' stints, with their salaries."""
    return similarity.find_comparable_stints(salary_model_split(spark, data_dir))
