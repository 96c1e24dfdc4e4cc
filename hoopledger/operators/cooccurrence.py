"""Find pairs of members that co-occur in many groups, without enumerating all pairs in large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.scratch import write_scratch_table

# Groups up to this size are collected into one row and produce at most half this many pairs per member.
MAX_SMALL_GROUP_SIZE = 32


def find_shared_memberships(
    memberships: DataFrame,
    member: str,
    group: Sequence[str],
    min_shared: int,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return one row per pair and shared group, with the input rows as structs ``a`` and ``b``, lower member first.

    The result is complete for every pair that shares at least ``min_shared`` groups. Less frequent pairs may be partly
    or entirely missing, so callers must count rows per pair and keep those that reach ``min_shared``. Members and
    groups must be non-null, and members must be unique within a group.
    """
    memberships = write_scratch_table(memberships)
    payload = F.struct(
        member, *[name for name in memberships.columns if name not in (member, *group)]
    )
    rows = memberships.select(member, *group, payload.alias("_row"))

    group_sizes = memberships.groupBy(*group).agg(F.count("*").alias("_size"))
    large_groups = write_scratch_table(
        group_sizes.filter(F.col("_size") > max_small_group_size)
    )
    if large_groups.isEmpty():
        return _find_small_group_pairs(rows, group)

    small_group_pairs = _find_small_group_pairs(
        rows.join(large_groups, list(group), "anti"), group
    )
    large_group_rows = write_scratch_table(rows.join(large_groups, list(group)))
    small_group_candidates = small_group_pairs.select(
        F.col("a")[member].alias("_one"), F.col("b")[member].alias("_other")
    )
    candidates = small_group_candidates.unionByName(
        _find_large_group_candidates(large_group_rows, member, group, min_shared)
    ).distinct()
    return small_group_pairs.unionByName(
        _find_shared_large_groups(candidates, large_group_rows, member, group)
    )


def _find_small_group_pairs(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Enumerate all member pairs within each group.

    Range partitioning colocates related groups, so their pairs are partially aggregated before the next shuffle.
    """
    grouped = (
        rows.repartitionByRange(*group)
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    )
    exploded = grouped.select("_rows", F.posexplode("_rows").alias("_position", "a"))
    return exploded.select(
        "a",
        F.explode(F.slice("_rows", F.col("_position") + 2, F.size("_rows"))).alias("b"),
    )


def _find_large_group_candidates(
    rows: DataFrame, member: str, group: Sequence[str], min_shared: int
) -> DataFrame:
    """Generate candidate pairs by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

    Two members that share ``min_shared`` large groups still share the smallest of them after each member's
    ``min_shared - 1`` largest groups are excluded. The largest groups therefore generate no pairs.
    """
    largest_first = Window.partitionBy(member).orderBy(F.desc("_size"), *group)
    excluded = rows.withColumn("_place", F.row_number().over(largest_first)).filter(
        F.col("_place") < min_shared
    )
    prefix_rows = rows.join(excluded, [member, *group], "anti")
    left, right = (
        prefix_rows.select(*group, F.col(member).alias(side))
        for side in ("_one", "_other")
    )
    return (
        left.join(right, list(group))
        .filter(F.col("_one") < F.col("_other"))
        .select("_one", "_other")
    )


def _find_shared_large_groups(
    candidates: DataFrame, rows: DataFrame, member: str, group: Sequence[str]
) -> DataFrame:
    """Find the large groups shared by each candidate pair, joining from the member that belongs to fewer of them."""
    group_counts = rows.groupBy(member).count()
    for side in ("_one", "_other"):
        side_counts = group_counts.select(
            F.col(member).alias(side), F.struct("count", member).alias(f"{side}_load")
        )
        candidates = candidates.join(prepare_skew_join_lookup(side_counts), side)
    oriented = candidates.select(
        F.least("_one_load", "_other_load")[member].alias(member),
        F.greatest("_one_load", "_other_load")[member].alias("_partner"),
    )
    partners = rows.select(
        F.col(member).alias("_partner"), *group, F.col("_row").alias("_partner_row")
    )
    shared = oriented.join(rows, member).join(partners, ["_partner", *group])
    return shared.select(
        F.least("_row", "_partner_row").alias("a"),
        F.greatest("_row", "_partner_row").alias("b"),
    )
