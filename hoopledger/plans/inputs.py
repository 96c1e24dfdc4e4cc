"""Readers for the raw tables in a data directory and the derived inputs that most jobs share.

Everything here is lazy and nothing is materialised, so a job reads and parses only the columns that it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import cleaning, pay, spending, views
from hoopledger.functions.nulls import all_not_null
from hoopledger.sources import files
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import (
    BOX_SCORES,
    PAYROLL,
    ROW_INDEX,
    SALARIES,
    SEASON_STATS,
    Layout,
)
from hoopledger.sources.parquet import read_table, table_path


def raw(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return read_table(spark, data_dir, layout.raw_table)


def create_empty_raw_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """Create an empty raw table from which a job can derive its output schema."""
    columns_ddl = ", ".join(f"{field.raw} string" for field in layout.fields)
    return create_local_df(spark, [], f"{ROW_INDEX} bigint, {columns_ddl}")


def is_processed(spark: SparkSession, data_dir: str, layout: Layout) -> bool:
    """Return whether the directory contains the cleaned dataset instead of the raw table."""
    has_raw = files.exists(spark, table_path(data_dir, layout.raw_table))
    return not has_raw and files.exists(spark, f"{data_dir}/{layout.dataset}")


def read_cleaned(
    spark: SparkSession, data_dir: str, layout: Layout, for_storage: bool = False
) -> DataFrame:
    """Return the cleaned rows of an export. An already processed directory is read as is."""
    if is_processed(spark, data_dir, layout):
        return spark.read.parquet(f"{data_dir}/{layout.dataset}")
    clean = cleaning.clean_for_storage if for_storage else cleaning.clean
    return clean(raw(spark, data_dir, layout), layout)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cleaned(spark, data_dir, BOX_SCORES)


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cleaned(spark, data_dir, SEASON_STATS)


def salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cleaned(spark, data_dir, SALARIES)


def read_paid_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.get_paid_stints(stats(spark, data_dir), salaries(spark, data_dir))


def read_team_payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one payroll per season and team: the earliest reported, or the highest for a processed directory."""
    team_lookup = read_table(spark, data_dir, "team_directory")
    if is_processed(spark, data_dir, PAYROLL):
        return spending.get_highest_payrolls(
            read_cleaned(spark, data_dir, PAYROLL), team_lookup
        ).filter(all_not_null("team"))
    return pay.get_team_payrolls(
        cleaning.clean_with_row_index(raw(spark, data_dir, PAYROLL), PAYROLL),
        team_lookup,
    )
