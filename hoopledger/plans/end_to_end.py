"""End-to-end pipeline job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.plans import warehouse
from hoopledger.plans.warehouse_models import WarehouseModels, rank_warehouse_players


def exports_to_rankings(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    model_dir: str,
    namespace: str,
    **csv_options,
) -> DataFrame:
    """Build the tables, views and both salary models from the CSV exports, then rank overpaid and best-value players.

    Also writes ``salary_predictions``, ``salary_model_metrics`` and ``salary_model_weights`` tables to the namespace.
    """
    warehouse.refresh(spark, raw_dir, processed_dir, namespace, **csv_options)
    warehouse.publish_views(spark, namespace)
    WarehouseModels(spark, namespace, model_dir).rebuild()
    return rank_warehouse_players(spark, namespace).drop("team")
