"""Compute the rows to delete from and insert into a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hoopledger.functions.nulls import null_safe_isin
from hoopledger.operators.joins import (
    prepare_skew_join_lookup,
    null_safe_join,
    union_all,
)
from hoopledger.operators.sieve import bloom_split, bloom_split_shared_keys
from hoopledger.scratch import write_scratch_table

# Up to this many keys are pushed down as an IN list; larger key sets use a min/max range.
_MAX_LISTED_KEYS = 200
# Adding an incoming key to a Bloom filter and joining it shuffles about as much data as this many stored key hashes.
_HASHES_PER_KEY = 5


@dataclass(frozen=True)
class ChangeSet:
    """Deletes (``leaving``) and inserts (``entering``) to apply to ``stored``. Deletes only need the key columns.

    ``size`` is the total number of deleted and inserted rows, if known without evaluating them.
    """

    stored: DataFrame
    leaving: DataFrame
    entering: DataFrame
    size: int | None = None

    def outcome(self) -> DataFrame:
        """Return the table's rows with the changes applied."""
        return _prefiltered_anti_join(self.stored, self.leaving).unionByName(
            self.entering
        )

    def touched(self, *columns: str) -> DataFrame:
        """Return the distinct values of ``columns`` across the deleted and inserted rows."""
        return (
            self.leaving.select(*columns)
            .unionByName(self.entering.select(*columns))
            .distinct()
        )


def filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored rows that match a row of ``keys`` on all of its columns. ``keys`` is read more than once.

    Stored rows are prefiltered during the scan, so very few non-matching rows are shuffled.
    """
    return null_safe_join(
        prefilter_by_keys(stored, keys),
        prepare_skew_join_lookup(keys.distinct()),
        keys.columns,
    )


def prefilter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of :func:`filter_by_keys` plus all rows of a few false-positive keys.

    No stored rows are shuffled.
    """
    return bloom_split(
        stored.filter(_build_pushdown_filter(keys, keys.columns[0])), keys
    ).suspects


def compute_replace_changes(
    stored: DataFrame, incoming: DataFrame, keys: DataFrame
) -> ChangeSet:
    """Compute the changes that replace the rows matching ``keys`` with ``incoming``, skipping unchanged rows."""
    incoming = write_scratch_table(incoming.select(*stored.columns))
    existing = write_scratch_table(filter_by_keys(stored, keys))
    return ChangeSet(
        stored,
        leaving=_anti_join(existing, incoming),
        entering=_anti_join(incoming, existing),
    )


def compute_upsert_changes(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    rank: Column,
    extra_batches: Sequence[DataFrame] = (),
    entering_only: bool = False,
) -> ChangeSet:
    """Compute an upsert that accepts an incoming row if its key is new or its ``rank`` exceeds the stored row's.

    ``incoming`` and each of ``extra_batches`` must have one row per key, and only the highest-ranked row across them
    can be inserted. The upsert is idempotent and independent of how rows are batched or how batches are ordered.

    Use ``entering_only`` for tables where an insert overwrites the row with the same key. No deletes are then emitted,
    only keys and ranks are read from ``stored``, and ``stored`` may include superseded rows.
    """
    # Stored rows are source 0 so that they take precedence on ties.
    sources = enumerate([incoming, *extra_batches], start=1)
    tagged = union_all(
        batch.select(*stored.columns, F.lit(source_id).alias("_source"))
        for source_id, batch in sources
    )
    incoming, (count, *key_range) = _stage_with_metrics(
        tagged, F.count("*"), *_build_range_aggregates(keys[0])
    )
    stored_candidates, incoming_candidates = _find_conflict_candidates(
        stored,
        incoming,
        keys,
        count,
        _build_range_filter(keys[0], *key_range),
        distinct=not extra_batches,
    )

    payload = F.struct(*[name for name in stored.columns if name not in keys])
    existing = stored_candidates.select(
        *keys, rank.alias("_rank"), F.lit(0).alias("_source"), payload.alias("_rest")
    )
    updates = incoming_candidates.select(*keys, rank.alias("_rank"), "_source")
    superseded = _find_superseded_rows(
        existing.unionByName(updates, allowMissingColumns=True), keys
    )
    is_incoming = F.col("_source") > 0
    if entering_only:
        superseded = superseded.filter(is_incoming).drop("_rest")
    superseded, (num_rejected, num_replaced) = _stage_with_metrics(
        superseded, F.count_if(is_incoming), F.count_if(~is_incoming)
    )

    deletes = (
        stored.limit(0)
        if entering_only
        else superseded.filter(~is_incoming).select(*keys, "_rest.*")
    )
    inserts = _prefiltered_anti_join(
        incoming, superseded.filter(is_incoming).select(*keys, "_source")
    )
    return ChangeSet(
        stored,
        deletes.select(*stored.columns),
        inserts.drop("_source"),
        size=count - num_rejected + num_replaced,
    )


def _find_superseded_rows(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows superseded within their key by a higher ``_rank``, or an equal one from an earlier ``_source``.

    Null ranks are not comparable, so those rows are never superseded.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("_rank"), "_source")
    )
    return (
        candidates.withColumn("_place", row_number)
        .filter("_place > 1 AND _rank IS NOT NULL")
        .drop("_place", "_rank")
    )


def _stage_with_metrics(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Write ``df`` to a scratch table and return it with the values of ``aggregates`` observed during the write."""
    metrics = {f"value_{i}": value for i, value in enumerate(aggregates)}
    observation = Observation()
    table = write_scratch_table(
        df.observe(observation, *[value.alias(name) for name, value in metrics.items()])
    )
    return table, [observation.get[name] for name in metrics]


def _find_conflict_candidates(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    count: int,
    range_filter: Column,
    distinct: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and incoming rows that may share a key with another row. Small batches are returned in full.

    ``incoming`` has ``count`` rows, all satisfying ``range_filter``. ``distinct`` indicates that its keys are unique.
    """
    incoming_keys = incoming.select(*keys)
    if count <= _MAX_LISTED_KEYS:
        return prefilter_by_keys(stored, incoming_keys), incoming
    in_range = stored.filter(range_filter)
    stored_count = in_range.count()
    if distinct and not stored_count:
        return in_range.limit(0), incoming.limit(0)
    if count * _HASHES_PER_KEY < stored_count:
        return bloom_split(in_range, incoming_keys).suspects, incoming
    stored_split, incoming_split = bloom_split_shared_keys(in_range, incoming, keys)
    return stored_split.suspects, incoming_split.suspects


def _build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every value of ``column`` in ``keys``.

    For a batch of recent games, this prunes the partitions and pages that contain only older games.
    """
    values = [value for (value,) in keys.select(column).take(_MAX_LISTED_KEYS + 1)]
    if len(values) <= _MAX_LISTED_KEYS:
        return null_safe_isin(column, values)
    return _build_range_filter(
        column, *keys.agg(*_build_range_aggregates(column)).first()
    )


def _build_range_aggregates(column: str) -> list[Column]:
    """Build the min, max and has-null aggregates whose values are passed to :func:`_build_range_filter`."""
    return [F.min(column), F.max(column), F.bool_or(F.isnull(column))]


def _build_range_filter(
    column: str, min_value: object, max_value: object, has_null: bool
) -> Column:
    return F.col(column).between(min_value, max_value) | (
        F.isnull(column) & F.lit(has_null)
    )


def _anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    return null_safe_join(left, right, right.columns, "anti")


def _prefiltered_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like :func:`_anti_join`, optimised for few matches. Rows ruled out by a Bloom filter are not shuffled."""
    candidates, unmatched = bloom_split(left, right)
    # Use an outer join because Spark would push an anti join below the Bloom filter.
    flagged = null_safe_join(
        candidates, right.withColumn("_found", F.lit(True)), right.columns, "left"
    )
    return unmatched.unionByName(flagged.filter(F.isnull("_found")).drop("_found"))
