"""Warehouse jobs that load the cleaned datasets into catalog tables and publish views over them.

Every step fully overwrites its output, so an interrupted run can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import views
from hoopledger.operators.joins import union_all
from hoopledger.plans import inputs
from hoopledger.plans.cleaning import store_cleaned, transform_exports
from hoopledger.session import run_concurrently
from hoopledger.sources import catalog
from hoopledger.sources.layouts import (
    BOX_SCORES,
    LAYOUTS,
    SALARIES,
    SEASON_STATS,
    Layout,
)
from hoopledger.workspace import NAMESPACE_DESCRIPTION, Workspace

log = logging.getLogger(__name__)


def load_directly(
    spark: SparkSession, processed_dir: str, namespace: str
) -> dict[str, DataFrame]:
    """Overwrite the four tables from their Parquet datasets, using the file schemas."""
    return _replace_tables(
        spark,
        namespace,
        lambda layout: spark.read.parquet(f"{processed_dir}/{layout.dataset}"),
    )


def load_through_staging(
    spark: SparkSession, processed_dir: str, namespace: str
) -> DataFrame:
    """Overwrite the four tables via external staging tables and return their row counts."""

    def get_staging_table_name(layout: Layout) -> str:
        return f"{namespace}.{layout.dataset}_staging"

    def stage_dataset(layout: Layout) -> DataFrame:
        catalog.register_external(
            spark, get_staging_table_name(layout), f"{processed_dir}/{layout.dataset}"
        )
        return spark.table(get_staging_table_name(layout))

    try:
        return catalog.row_counts(_replace_tables(spark, namespace, stage_dataset))
    finally:
        for layout in LAYOUTS:
            catalog.drop_table(spark, get_staging_table_name(layout))


def publish_views(spark: SparkSession, namespace: str) -> DataFrame:
    """Create or replace the five standard views over the loaded tables and return their row and column counts."""

    def publish_view(name: str, query: str) -> DataFrame:
        view_df = catalog.replace_view(spark, f"{namespace}.{name}", query)
        row_count_df = view_df.agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        return row_count_df.withColumn("column_count", F.lit(len(view_df.columns)))

    return union_all(
        publish_view(name, query)
        for name, query in views.get_view_definitions(namespace).items()
    )


def refresh(
    spark: SparkSession, raw_dir: str, processed_dir: str, namespace: str, **csv_options
) -> DataFrame:
    """Run a full refresh of the four tables from their CSV exports and return row counts per season."""
    for summary in transform_exports(
        spark, raw_dir, processed_dir, **csv_options
    ).collect():
        log.info("Cleaned %s", summary.asDict())
    return catalog.row_counts(load_directly(spark, processed_dir, namespace), "season")


def load_warehouse_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw tables, load them into managed tables via external staging tables, and return row counts."""
    workspace = Workspace(spark, out_dir)
    run_concurrently(
        spark, lambda layout: store_cleaned(workspace, data_dir, layout), LAYOUTS
    )
    return load_through_staging(spark, workspace.root, workspace.namespace())


def publish_analytics_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cleaned tables, publish the five standard views, and return each view's row and column counts."""
    namespace = Workspace(spark, out_dir).namespace()
    required_layouts = (BOX_SCORES, SEASON_STATS, SALARIES)
    _replace_tables(
        spark,
        namespace,
        lambda layout: inputs.read_cleaned(spark, data_dir, layout, for_storage=True),
        required_layouts,
    )
    return publish_views(spark, namespace)


def _replace_tables(
    spark: SparkSession,
    namespace: str,
    rows_of: Callable[[Layout], DataFrame],
    layouts: Sequence[Layout] = LAYOUTS,
) -> dict[str, DataFrame]:
    catalog.create_namespace(spark, namespace, NAMESPACE_DESCRIPTION)

    def load_table(layout: Layout) -> tuple[str, DataFrame]:
        return layout.dataset, catalog.replace_table(
            rows_of(layout), namespace, layout.dataset
        )

    return dict(run_concurrently(spark, load_table, layouts))
