"""Streaming Parquet file sources and a runner that processes them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopledger.scratch import new_scratch_path, scratch_scope
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import BOX_SCORES, SEASON_STATS, Layout
from hoopledger.workspace import Workspace

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Feed:
    """A file source at ``<data_dir>/<table>.parquet``: typed metadata columns, then a layout's raw string columns."""

    table: str
    own_columns: str
    layout: Layout

    @property
    def schema(self) -> str:
        return ", ".join(
            [self.own_columns, *[f"{field.raw} string" for field in self.layout.fields]]
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty batch, from which a job can derive its table schemas."""
        return create_local_df(spark, [], self.schema)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        # The streaming file source treats a plain path as a directory. A glob pattern can also match a single file.
        pattern = f"{data_dir}/{{{self.table}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
            .parquet(pattern)
        )


BOX_SCORE_FEED = Feed(
    BOX_SCORES.raw_table, "row_idx bigint, filed_at timestamp_ntz", BOX_SCORES
)
SEASON_STATS_FEED = Feed(SEASON_STATS.raw_table, "row_idx bigint", SEASON_STATS)
FIX_FEED = Feed(
    "box_score_fixes",
    "fix_id bigint, issued_at timestamp_ntz, fix_kind string",
    BOX_SCORES,
)


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    on_batch: Callable[[DataFrame], object],
    workspace: Workspace,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> None:
    """Call ``on_batch`` for each micro-batch of ``stream_df``, resuming from ``checkpoint_name`` in the workspace.

    Without ``trigger_interval``, return once all available files are processed. With one, such as ``"5 minutes"``,
    keep polling for new files. An interrupted batch is replayed, so ``on_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            on_batch(
                batch_df
                if output_mode == "append"
                else _materialize_batch(batch_df, workspace.spark)
            )

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", workspace.path(f"checkpoints/{checkpoint_name}"))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _materialize_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Write a stateful stream's micro-batch once and read it back in the caller's session.

    The stream's own session would repeat the state update on every action. It also disables adaptive query execution,
    so it would not split skewed keys, and each task would write a file to every partition.
    """
    path = new_scratch_path(spark, "batch")
    batch_df.write.parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)
