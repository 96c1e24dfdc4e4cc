"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hoopledger.sources import files
from hoopledger.sources.parquet import dense_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class _Scope:
    folder: str
    checkpoints: list[str] = field(default_factory=list)


_scope: ContextVar[_Scope | None] = ContextVar("scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A temporary folder stands in for the setting only in local mode, where all tasks run on one machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hoopledger-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables and checkpoints created within the context when it exits successfully."""
    with files.temporary_folder(spark, get_scratch_root(spark), "scope") as scope_dir:
        token = _scope.set(scope := _Scope(scope_dir))
        try:
            yield
        finally:
            _scope.reset(token)
        for checkpoint_dir in scope.checkpoints:
            files.remove_scratch_folder(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage without creating it."""
    scope = _scope.get()
    return files.unique_path(scope.folder if scope else get_scratch_root(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared scratch storage, freezing its partitions and truncating its lineage."""
    get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if scope := _scope.get():
        # Spark generates the checkpoint path and exposes it only through the underlying RDD.
        scope.checkpoints.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a repartitioned DataFrame for repeated joins. Lost partitions are recomputed from the source table."""
    df.persist()
    try:
        # Materialize the cache so the planner knows its partitioning.
        df.count()
        yield df
    finally:
        df.unpersist()


def write_scratch_table(
    df: DataFrame, *partition_columns: str, dense: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Use this instead of :func:`materialize` for join inputs: a checkpoint inherits its plan's size estimate,
    while a table gives the optimizer the actual size when deciding whether to broadcast it.
    """
    path = new_scratch_path(df.sparkSession, "step")
    (dense_writer(df) if dense else df.write).partitionBy(*partition_columns).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
