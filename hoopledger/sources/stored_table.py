"""A crash-safe, merge-on-read Parquet table whose row-level write cost is proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopledger.operators.changes import ChangeSet, compute_replace_changes
from hoopledger.operators.sieve import build_bloom_split_sql
from hoopledger.sources import catalog, files
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.parquet import dense_writer

# Estimated cost of opening a file, expressed in bytes read.
_BYTES_PER_OPEN = 2**20
# Allow about fifty small change sets before compaction, regardless of table size.
_ALLOWANCE_BYTES = 100 * _BYTES_PER_OPEN
# Change sets up to this many rows are rebalanced to avoid small files. Larger ones already produce large enough files.
_SMALL_CHANGE_ROWS = 100_000

_CURRENT_ROWS_SQL = """
WITH sifted AS ({sifted})
SELECT {columns} FROM sifted WHERE NOT _suspect
UNION ALL
SELECT {columns}
FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY version DESC, leaves) AS recency
    FROM (
        SELECT {columns}, leaves, version FROM {{changes}}
        UNION ALL
        SELECT {columns}, false, 0 FROM sifted WHERE _suspect
    )
)
WHERE recency = 1 AND NOT leaves
"""


@dataclass(frozen=True)
class StoredTable:
    """A table with primary key ``keys``, stored as a snapshot plus a change log.

    Bulk loads preserve the input row order. Compaction partitions the rows by a calendar column and sorts them.

    Each write goes to a directory that no reader uses yet and is committed by an empty marker file in ``versions``.
    Snapshots alternate between two directories, so the previous one stays readable. Concurrent writers are unsupported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_column: str = "season"

    def read(self, with_former: bool = False) -> DataFrame:
        """Return the current rows (empty if the table was never written). Later changes do not affect the result.

        Only snapshot rows that may match a change are shuffled. ``with_former`` also includes the rows deleted or
        replaced since the snapshot was written, which takes a single scan and no shuffle.
        """
        scans = {
            name: self.spark.read.schema(schema).parquet(path)
            for name, (path, schema) in self._parts().items()
        }
        if "changes" not in scans:
            return (
                scans["snapshot"].select(*self.schema.names)
                if scans
                else create_local_df(self.spark, [], self.schema)
            )
        scans["changes"] = scans["changes"].filter(F.col("version") <= self.version)
        if with_former:
            upserts_df = scans["changes"].filter(~F.col("leaves"))
            return (
                scans["snapshot"]
                .select(*self.schema.names)
                .union(upserts_df.select(*self.schema.names))
            )
        return self.spark.sql(self._current_rows_sql(), **scans)

    def publish(
        self, view: str, columns: Sequence[str], condition: str = "true"
    ) -> None:
        """Publish the given columns of the current rows as the catalog view ``view``, backed by external tables."""
        parts = self._parts()
        for name, (path, schema) in parts.items():
            catalog.register_external(self.spark, f"{view}_{name}", path, schema)
        source_sql = f"{view}_snapshot"
        if "changes" in parts:
            changes_sql = (
                f"(SELECT * FROM {view}_changes WHERE version <= {self.version})"
            )
            source_sql = f"({self._current_rows_sql().format(snapshot=source_sql, changes=changes_sql)})"
        catalog.replace_view(
            self.spark,
            view,
            f"SELECT {', '.join(columns)} FROM {source_sql} WHERE {condition}",
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._head()[0]

    def exists(self) -> bool:
        return self.version > 0

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as is, without shuffling or sorting."""
        self._write_snapshot(df.select(*self.schema.names))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with a partitioned, sorted snapshot. ``df`` may be derived from :meth:`read`."""
        sorted_df = self._arranged(df.select(*self.schema.names), self.partition_column)
        self._write_snapshot(sorted_df, self.partition_column)

    def apply(self, changes: ChangeSet) -> None:
        """Atomically write the upserted rows and deleted keys. An empty change set writes nothing.

        An upserted row replaces the stored row with the same key, whether or not that key is also listed as deleted.
        """
        deletes_df = changes.leaving.select(*self.keys, F.lit(True).alias("leaves"))
        upserts_df = changes.entering.select(
            *self.schema.names, F.lit(False).alias("leaves")
        )
        changes_df = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
        version, snapshot_dir = self._head()
        if not version:
            self.overwrite(upserts_df)
        elif row_count := (
            changes_df.count() if changes.size is None else changes.size
        ):
            changes_df = (
                self._arranged(changes_df)
                if row_count <= _SMALL_CHANGE_ROWS
                else changes_df
            )
            dense_writer(changes_df).parquet(
                f"{self._changes(snapshot_dir)}/version={version + 1}", "overwrite"
            )
            self._finish(version + 1, snapshot_dir)

    def upsert(self, df: DataFrame, keys: DataFrame) -> None:
        """Replace all stored rows that match ``keys`` with ``df``. Idempotent: repeating the call writes nothing."""
        if self.exists():
            self.apply(compute_replace_changes(self.read(), df, keys))
            self.compact_if_due()
        else:
            self.overwrite(df)

    def compact(self) -> None:
        """Merge the change log into a new snapshot, rewriting every row once."""
        if "changes" in self._parts():
            self.overwrite(self.read())

    def compact_if_due(self) -> None:
        """Compact once the change log exceeds a third of the snapshot's read cost, to bound write amplification."""

        def estimate_read_cost(directory: str) -> int:
            size_bytes, file_count = files.get_size_and_file_count(
                self.spark, directory
            )
            return size_bytes + file_count * _BYTES_PER_OPEN

        parts = self._parts()
        if (
            "changes" in parts
            and estimate_read_cost(parts["changes"][0])
            > estimate_read_cost(parts["snapshot"][0]) / 3 + _ALLOWANCE_BYTES
        ):
            self.compact()

    def _write_snapshot(self, df: DataFrame, *partition_columns: str) -> None:
        version, current_dir = self._head()
        next_dir = "b" if current_dir == "a" else "a"
        writer = (
            dense_writer(df)
            .partitionBy(*partition_columns)
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{self.path}/{next_dir}", "overwrite")
        self._finish(version + 1, next_dir)

    def _versions(self) -> list[tuple[int, str]]:
        """Return the version and snapshot directory of each commit, in order."""
        versions_dir = f"{self.path}/versions"
        marker_names = (
            files.list_names(self.spark, versions_dir)
            if files.exists(self.spark, versions_dir)
            else []
        )
        return [
            (int(version), snapshot_dir)
            for version, snapshot_dir in (name.split("_") for name in marker_names)
        ]

    def _head(self) -> tuple[int, str]:
        return max(self._versions(), default=(0, ""))

    def _finish(self, version: int, snapshot_dir: str) -> None:
        files.write_note(
            self.spark, f"{self.path}/versions/{version:012}_{snapshot_dir}", ""
        )

    def _parts(self) -> dict[str, tuple[str, StructType]]:
        """Return the path and schema of the ``snapshot`` and its ``changes``, omitting any that do not exist."""
        snapshot_dirs = [snapshot_dir for _, snapshot_dir in self._versions()[-2:]]
        parts = (
            {"snapshot": (f"{self.path}/{snapshot_dirs[-1]}", self.schema)}
            if snapshot_dirs
            else {}
        )
        if len(snapshot_dirs) == 2 and snapshot_dirs[0] == snapshot_dirs[1]:
            schema = StructType(
                [
                    *self.schema,
                    *StructType().add("leaves", "boolean").add("version", "long"),
                ]
            )
            parts["changes"] = self._changes(snapshot_dirs[-1]), schema
        return parts

    def _changes(self, snapshot_dir: str) -> str:
        """Return the change log path, nested under the snapshot so that overwrites delete it but scans ignore it."""
        return f"{self.path}/{snapshot_dir}/_since/changes"

    def _current_rows_sql(self) -> str:
        bloom_split_sql = build_bloom_split_sql("{snapshot}", "{changes}", self.keys)
        columns = ", ".join(self.schema.names)
        keys = ", ".join(self.keys)
        return _CURRENT_ROWS_SQL.format(
            columns=columns, keys=keys, sifted=bloom_split_sql
        )

    def _arranged(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Rebalance for even file sizes and sort by key, so that key lookups can skip most Parquet pages."""
        return df.hint("rebalance", *partition_columns).sortWithinPartitions(
            *partition_columns, *self.keys
        )
