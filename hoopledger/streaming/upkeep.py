"""Upsert micro-batches into a keyed table and keep its summary table in sync.

A late row can replace one that was already counted, which a streaming aggregation cannot retract. The deduplicated
rows are therefore stored, with only the required columns, and the summary is updated from the removed and added rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from hoopledger.operators.changes import (
    ChangeSet,
    compute_upsert_changes,
    filter_by_keys,
)
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.stored_table import StoredTable


class Summary(Protocol):
    table: StoredTable

    def seed(self, rows: DataFrame) -> None:
        """Build the initial summary from all rows."""

    def update(self, changes: ChangeSet, version: int) -> None:
        """Apply changes computed against this source table version. They may be replayed after a failure."""


@dataclass(frozen=True)
class RecomputedSummary:
    """A summary whose groups (one per table key) are small enough to recompute whenever they change."""

    table: StoredTable
    summarise: Callable[[DataFrame], DataFrame]

    def seed(self, rows: DataFrame) -> None:
        self.table.overwrite(self.summarise(rows))

    def update(self, changes: ChangeSet, version: int) -> None:
        affected_keys_df = write_scratch_table(changes.touched(*self.table.keys))
        self.table.upsert(
            self.summarise(filter_by_keys(changes.outcome(), affected_keys_df)),
            keys=affected_keys_df,
        )


def merge_batch(
    table: StoredTable,
    batch_df: DataFrame,
    priority: Column,
    summary: Summary | None = None,
) -> None:
    """Idempotently upsert a batch with unique keys into ``table``, keeping the highest ``priority`` row per key."""
    if table.exists():
        changes = compute_upsert_changes(table.read(), batch_df, table.keys, priority)
        # Update the summary first, so that a batch replayed after a failure still produces the full change set.
        if summary and summary.table.exists():
            summary.update(changes, table.version)
        table.apply(changes)
        table.compact_if_due()
    else:
        table.load(batch_df)
    if summary and not summary.table.exists():
        summary.seed(table.read())
