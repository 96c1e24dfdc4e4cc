"""Salary model jobs for an already loaded warehouse. Each step can run independently and looks up its inputs by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import views
from hoopledger.models import explain, salary
from hoopledger.models.store import ModelStore
from hoopledger.scratch import materialize
from hoopledger.session import run_concurrently
from hoopledger.sources import catalog
from hoopledger.sources.layouts import SALARIES, SEASON_STATS

TRAINING_VIEW = "v_ml_salary_training"


class WarehouseModels:
    """The models of a namespace that has ``player_season_stats`` and ``player_salaries``, which stay as they are."""

    def __init__(
        self, spark: SparkSession, namespace: str, model_dir: str | None = None
    ):
        self.spark, self.namespace = spark, namespace
        self.store = ModelStore(
            spark,
            model_dir or f"{spark.catalog.getDatabase(namespace).locationUri}/models",
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The model dataset: eligible rows of the training view, plus the team column."""
        stints_df = views.get_paid_stints(
            self.table(SEASON_STATS.dataset), self.table(SALARIES.dataset)
        )
        return materialize(salary.build_model_dataset(stints_df))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def train(self) -> None:
        """Replace the training view, drop stale predictions, then retrain both models."""
        view_query = views.get_view_definitions(self.namespace)[TRAINING_VIEW]
        catalog.replace_view(
            self.spark, f"{self.namespace}.{TRAINING_VIEW}", view_query
        )
        catalog.drop_table(self.spark, f"{self.namespace}.{salary.PREDICTIONS_TABLE}")
        salary.train(self.rows, self.store, *salary.MODEL_DISPLAY_NAMES)

    def evaluate(self) -> DataFrame:
        """Replace ``salary_model_weights`` and ``salary_model_metrics``, and return the second."""
        models = {name: self.store.load(name) for name in salary.MODEL_DISPLAY_NAMES}
        weights_df = explain.linear_weights(
            self.spark, models[salary.LINEAR_MODEL_NAME]
        )
        catalog.replace_table(weights_df, self.namespace, "salary_model_weights")
        return catalog.replace_table(
            salary.evaluate(self.rows, models), self.namespace, "salary_model_metrics"
        )

    def predict(self) -> DataFrame:
        """Replace ``salary_predictions``. Its last column is the team, which tells a traded player's stints apart."""
        predictions_df = salary.predictions(
            self.rows, self.store.load(salary.BOOSTED_MODEL_NAME), "team"
        )
        return catalog.replace_table(
            predictions_df, self.namespace, salary.PREDICTIONS_TABLE
        )

    def rebuild(self) -> None:
        self.train()
        run_concurrently(self.spark, lambda step: step(), (self.evaluate, self.predict))


def train_warehouse_models(
    spark: SparkSession, namespace: str, model_dir: str | None = None
) -> DataFrame:
    """Train both salary models on the namespace's tables, save them, and return the linear coefficients."""
    models = WarehouseModels(spark, namespace, model_dir)
    models.train()
    return explain.linear_weights(spark, models.store.load(salary.LINEAR_MODEL_NAME))


def evaluate_warehouse_models(
    spark: SparkSession, namespace: str, model_dir: str | None = None
) -> DataFrame:
    """Save both models' holdout metrics and the linear coefficients to the namespace, and return the metrics."""
    return WarehouseModels(spark, namespace, model_dir).evaluate()


def predict_warehouse_salaries(
    spark: SparkSession, namespace: str, model_dir: str | None = None
) -> DataFrame:
    """Overwrite the namespace's salary predictions table using the saved boosted model."""
    return WarehouseModels(spark, namespace, model_dir).predict()


def rank_warehouse_players(spark: SparkSession, namespace: str) -> DataFrame:
    """Build the most-overpaid and best-value rankings from the namespace's saved predictions."""
    return salary.build_combined_rankings(
        spark.table(f"{namespace}.{salary.PREDICTIONS_TABLE}")
    )


def model_warehouse(
    spark: SparkSession, namespace: str, model_dir: str | None = None
) -> DataFrame:
    """Train, evaluate, predict and rank in one run. Return each stint's ranks and predictions from both models."""
    models = WarehouseModels(spark, namespace, model_dir)
    models.rebuild()
    join_keys = list(views.STINT_KEY)
    linear_df = salary.score(models.rows, models.store.load(salary.LINEAR_MODEL_NAME))
    boosted_df = models.table(salary.PREDICTIONS_TABLE).select(
        *join_keys, salary.PREDICTION_COLUMN, "overpay_amount"
    )
    ranks_df = (
        rank_warehouse_players(spark, namespace)
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("list_name") == "most_overpaid", F.col("place"))).alias(
                "overpaid_place"
            ),
            F.max(F.when(F.col("list_name") == "best_value", F.col("place"))).alias(
                "value_place"
            ),
        )
    )
    return (
        linear_df.withColumnRenamed(salary.PREDICTION_COLUMN, salary.LINEAR_MODEL_NAME)
        .join(
            boosted_df.withColumnRenamed(
                salary.PREDICTION_COLUMN, salary.BOOSTED_MODEL_NAME
            ),
            join_keys,
        )
        .join(ranks_df, join_keys, "left")
    )
