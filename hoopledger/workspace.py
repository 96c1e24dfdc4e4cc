"""Output locations for a job's datasets and tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopledger.scratch import new_scratch_path
from hoopledger.sources import catalog, files
from hoopledger.sources.parquet import write_dataset
from hoopledger.sources.stored_table import StoredTable

NAMESPACE_DESCRIPTION = "Basketball performance and pay"


class Workspace:
    """An output directory: ``out_dir`` if given, otherwise a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = (
            files.qualify_path(spark, out_dir)
            if out_dir
            else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, dense: bool = False) -> DataFrame:
        """Overwrite the Parquet dataset ``name`` and read it back."""
        return write_dataset(df, self.root, name, dense)

    def table(
        self,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        partition_column: str = "season",
    ) -> StoredTable:
        """Return the mutable table ``name``, with the schema of ``template_df`` and primary key ``keys``."""
        return StoredTable(
            self.spark,
            self.path(name),
            template_df.schema.toNullable(),
            keys,
            partition_column,
        )

    def seeded_table(
        self, name: str, initial_df: DataFrame, keys: Sequence[str]
    ) -> StoredTable:
        """Return the mutable table ``name``, loading ``initial_df`` unless an earlier run committed the initial load."""
        table = self.table(name, initial_df, keys)
        if not table.exists():
            table.load(initial_df)
        return table

    def namespace(self) -> str:
        """Return the catalog namespace that stores its tables in this workspace, creating it if needed."""
        name = f"hoopledger_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        catalog.create_namespace(
            self.spark, name, NAMESPACE_DESCRIPTION, self.path("warehouse")
        )
        return name
