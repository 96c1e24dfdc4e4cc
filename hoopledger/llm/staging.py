"""Disk housekeeping for operators that work in several stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hoopledger.scratch import new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``operator`` when it is called, and keep nothing on disk but its result.

    The result is a Parquet table in the shared scratch space, so it outlives any executor. The operator's own
    scratch tables are removed when it ends.
    """

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, operator.__name__.strip("_"))
        with scratch_scope(spark), prompt_shuffle_cleanup(spark):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop a step's shuffle files when the step ends, rather than at some later garbage collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
