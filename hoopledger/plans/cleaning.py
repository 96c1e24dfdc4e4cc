"""Cleaning jobs: from raw exports to typed, deduplicated Parquet datasets."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning
from hoopledger.plans import inputs
from hoopledger.session import run_concurrently
from hoopledger.sources.catalog import row_counts
from hoopledger.sources.csv_exports import (
    find_export,
    resolve_reader_options,
    read_export,
)
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import (
    BOX_SCORES,
    LAYOUTS,
    PAYROLL,
    SALARIES,
    SEASON_STATS,
    Layout,
)
from hoopledger.sources.parquet import write_dataset, write_table
from hoopledger.sources.salary_files import read_deliveries
from hoopledger.workspace import Workspace


def transform_exports(
    spark: SparkSession, raw_dir: str, processed_dir: str, **csv_options
) -> DataFrame:
    """Clean the four CSV exports into Parquet datasets and return raw, filtered, duplicate and written row counts.

    All headers are validated before anything is overwritten, and each export is scanned once. Row counts are collected
    during the write.
    """
    exports = _read_exports(spark, raw_dir, csv_options)

    def write(layout: Layout) -> tuple:
        observation = Observation()
        cleaned = cleaning.clean_and_count(exports[layout], layout, observation)
        write_dataset(cleaned, processed_dir, layout.dataset, dense=True)
        raw_count, valid_count, written_count = (
            observation.get.get(name) or 0 for name in ("seen", "wanted", "kept")
        )
        return (
            layout.dataset,
            raw_count,
            raw_count - valid_count,
            valid_count - written_count,
            written_count,
        )

    return create_local_df(
        spark,
        run_concurrently(spark, write, LAYOUTS),
        "dataset string, raw_rows bigint, filtered_rows bigint, duplicate_rows bigint, written_rows bigint",
    )


def import_exports(
    spark: SparkSession, raw_dir: str, data_dir: str, **csv_options
) -> DataFrame:
    """Load the four CSV exports, uncleaned, into the raw Parquet tables that the audits and streams read."""
    exports = _read_exports(spark, raw_dir, csv_options)
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast(
        "timestamp_ntz"
    )
    exports[BOX_SCORES] = exports[BOX_SCORES].withColumn("filed_at", now)

    def write(layout: Layout) -> tuple[str, DataFrame]:
        return layout.raw_table, write_table(
            exports[layout], data_dir, layout.raw_table
        )

    return row_counts(dict(run_concurrently(spark, write, LAYOUTS)))


def import_salary_files(
    spark: SparkSession, delivery_dir: str, data_dir: str
) -> DataFrame:
    """Load a directory of delivered salary files into the source table for salary updates, and list the files."""
    return write_table(
        read_deliveries(spark, delivery_dir), data_dir, "salary_files"
    ).drop("csv_text")


def store_cleaned(workspace: Workspace, data_dir: str, layout: Layout) -> DataFrame:
    """Overwrite the cleaned dataset for one raw table and return a DataFrame that reads it."""
    cleaned = inputs.read_cleaned(workspace.spark, data_dir, layout, for_storage=True)
    return workspace.write(cleaned, layout.dataset, dense=True)


def clean_box_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per player and game played, with per-36 rates, true shooting and a home flag."""
    return store_cleaned(Workspace(spark, out_dir), data_dir, BOX_SCORES)


def clean_season_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row of season statistics per stint, excluding the total rows of traded players."""
    return store_cleaned(Workspace(spark, out_dir), data_dir, SEASON_STATS)


def clean_salaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one salary per player and season, in whole dollars."""
    return store_cleaned(Workspace(spark, out_dir), data_dir, SALARIES)


def clean_payroll(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every parseable team payroll in whole dollars, without deduplicating."""
    return store_cleaned(Workspace(spark, out_dir), data_dir, PAYROLL)


def _read_exports(
    spark: SparkSession, raw_dir: str, csv_options: dict
) -> dict[Layout, DataFrame]:
    def read(layout: Layout) -> DataFrame:
        return read_export(
            spark,
            find_export(spark, raw_dir, layout),
            layout,
            **resolve_reader_options(layout, csv_options),
        )

    return dict(zip(LAYOUTS, run_concurrently(spark, read, LAYOUTS)))
