"""Helpers for managing namespaces, tables and views in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopledger.operators.joins import union_all
from hoopledger.sources import files
from hoopledger.sources.parquet import dense_writer


def create_namespace(
    spark: SparkSession, namespace: str, description: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist. Without ``location``, it uses the session's warehouse directory."""
    clauses = f"COMMENT {_quote_sql_literal(description)}" + (
        f" LOCATION {_quote_sql_literal(location)}" if location else ""
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) {clauses}", {"name": namespace}
    )


def register_external(
    spark: SparkSession, table_name: str, path: str, schema: StructType | None = None
) -> None:
    """Create or replace an external table over the Parquet files at ``path``."""
    drop_table(spark, table_name)
    spark.catalog.createTable(table_name, path=path, source="parquet", schema=schema)


def drop_table(spark: SparkSession, table_name: str) -> None:
    """Drop a table if it exists. An external table's data files are not deleted."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})


def replace_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Create or replace the managed table ``namespace.name`` from ``df``, and return it.

    An interrupted run or an in-memory catalog can leave an orphaned table directory. Spark requires an empty
    location to create a managed table, so the directory is first overwritten with an empty DataFrame.
    """
    spark = df.sparkSession
    table_name = f"{namespace}.{name}"
    is_managed = (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType == "MANAGED"
    )
    table_dir = f"{spark.catalog.getDatabase(namespace).locationUri}/{name}"
    if not is_managed and files.exists(spark, table_dir):
        # An empty partitioned write with the _SUCCESS marker disabled produces no files.
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        spark.range(0).withColumn("part", F.lit(0)).write.options(**options).parquet(
            table_dir, "overwrite", "part"
        )
    dense_writer(df).format("parquet").mode("overwrite").saveAsTable(table_name)
    return spark.table(table_name)


def replace_view(spark: SparkSession, view_name: str, query: str) -> DataFrame:
    """Create or replace a catalog view, and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return spark.table(view_name)


def row_counts(tables: Mapping[str, DataFrame], *group_columns: str) -> DataFrame:
    """Return ``table_name``, ``group_columns`` and ``row_count`` per table. Without grouping, empty tables report 0."""
    return union_all(
        df.groupBy(*group_columns)
        .count()
        .select(
            F.lit(name).alias("table_name"),
            *group_columns,
            F.col("count").alias("row_count"),
        )
        for name, df in tables.items()
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
