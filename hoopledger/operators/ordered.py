"""Ordered window calculations for keys that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module range-partitions rows by key *and* sort
order, which splits a large key into consecutive blocks. Windows then run within each block, using only a small
amount of state from the other blocks: a few overlapping boundary rows, or one row of totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopledger.operators.joins import null_safe_join, union_all
from hoopledger.scratch import materialize

_BLOCK_COLUMN = "_block"
_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows range-partitioned into task-sized blocks by ``keys``, then ``order``, which must be unique within a key."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedBlocks:
        """Range-partition ``df`` into blocks. The result is checkpointed because range boundaries are sampled."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(partitioned), tuple(keys), tuple(order))

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far, without the block ID."""
        return self.blocks.drop(_BLOCK_COLUMN)

    def subdivide(self) -> OrderedBlocks:
        """Return the same blocks with the first order column moved into the key."""
        return replace(self, keys=(*self.keys, self.order[0]), order=self.order[1:])

    def with_neighbours(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> OrderedBlocks:
        """Add per-key window ``columns`` that read at most ``before`` preceding and ``after`` following rows."""
        base_rows = self.blocks.withColumn(_OVERLAP_COLUMN, F.lit(False))
        overlaps = [
            self._edge_rows(count, direction)
            for count, direction in ((before, 1), (after, -1))
            if count
        ]
        window = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)
        windowed = union_all([base_rows, *overlaps]).withColumns(dict(columns(window)))
        return replace(
            self, blocks=windowed.filter(~F.col(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN)
        )

    def with_running(
        self,
        sums_before: Mapping[str, Column] | None = None,
        maxima_before: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> OrderedBlocks:
        """Add running sums and maxima over each key's strictly preceding rows, and ``totals`` over all of its rows.

        With no preceding values, a running sum is 0 and a running maximum is null.
        """
        measures = [
            *[
                (name, value, F.sum, _null_safe_add, -1)
                for name, value in (sums_before or {}).items()
            ],
            *[
                (name, value, F.max, F.greatest, -1)
                for name, value in (maxima_before or {}).items()
            ],
            *[
                (name, value, F.sum, F.coalesce, Window.unboundedFollowing)
                for name, value in (totals or {}).items()
            ],
        ]
        across_blocks = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        within_block = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(
            *self.order
        )
        subtotals, carry_exprs, output_exprs = [], {}, {}
        for name, value, aggregate, combine, frame_end in measures:
            carry_col = f"_carry_{name}"
            frame = (Window.unboundedPreceding, frame_end)
            subtotals.append(aggregate(value).alias(carry_col))
            carry_exprs[carry_col] = aggregate(carry_col).over(
                across_blocks.rowsBetween(*frame)
            )
            output_exprs[name] = combine(
                F.col(carry_col),
                aggregate(value).over(within_block.rowsBetween(*frame)),
            )

        carry_df = (
            self.blocks.groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(*subtotals)
            .withColumns(
                {
                    **carry_exprs,
                    "_spans": F.count("*").over(Window.partitionBy(*self.keys)),
                }
            )
            .filter(F.col("_spans") > 1)
            .drop("_spans")
        )
        # Only a block's first and last keys can span blocks, so the broadcast has at most two rows per block.
        joined = null_safe_join(
            self.blocks, F.broadcast(carry_df), [*self.keys, _BLOCK_COLUMN], "left"
        )
        return replace(self, blocks=joined.withColumns(output_exprs).drop(*carry_exprs))

    def _edge_rows(self, count: int, direction: int) -> DataFrame:
        """Copy each block's last rows to following blocks (``direction`` 1) or its first rows to preceding ones (-1).

        Rows are replicated to ``count`` blocks because a block may contain fewer than ``count`` rows.
        """
        sort_order = F.desc if direction > 0 else F.asc
        boundary_window = Window.partitionBy(_BLOCK_COLUMN).orderBy(
            *map(sort_order, (*self.keys, *self.order))
        )
        target_blocks = F.sequence(
            F.col(_BLOCK_COLUMN) + direction, F.col(_BLOCK_COLUMN) + direction * count
        )
        return (
            self.blocks.withColumn(
                _OVERLAP_COLUMN, F.row_number().over(boundary_window)
            )
            .filter(F.col(_OVERLAP_COLUMN) <= count)
            .withColumn(_OVERLAP_COLUMN, F.lit(True))
            .withColumn(_BLOCK_COLUMN, F.explode(target_blocks))
        )


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))
