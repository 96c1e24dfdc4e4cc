"""Parquet input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Parquet falls back to plain encoding once a column's dictionary is full. The default size fits about 40,000 names.
_DICTIONARY_BYTES = 8 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def dense_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with a larger dictionary page, for large tables with repeated names.

    File size would otherwise grow faster than row count. Uses Zstandard unless the session configures a codec.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec).option(
        "parquet.dictionary.page.size", _DICTIONARY_BYTES
    )


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite an input table with ``df`` and read it back."""
    return _overwrite_parquet(df, table_path(data_dir, name))


def write_dataset(
    df: DataFrame, directory: str, name: str, dense: bool = False
) -> DataFrame:
    """Overwrite the dataset ``<directory>/<name>`` with ``df`` and read it back."""
    return _overwrite_parquet(df, f"{directory}/{name}", dense)


def _overwrite_parquet(df: DataFrame, path: str, dense: bool = False) -> DataFrame:
    (dense_writer(df) if dense else df.write).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
