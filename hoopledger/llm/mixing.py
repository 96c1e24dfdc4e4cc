"""Mix overlapping sources to target weights.

Documents with the same set of sources form a pool. A min-cost flow allocates each pool's words to its sources while
minimising repetition. Whole documents are then sampled from each pool in a seeded order. When a long document does
not fit, top-up rounds fill the remaining gap with shorter ones, starting with the least repeated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.llm.documents import deduplicate_by_id
from hoopledger.llm.quota_flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from hoopledger.llm.staging import staged
from hoopledger.operators.ordered import OrderedBlocks
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.frames import create_local_df

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# The flow network has one node per pool. It is solved on the driver and broadcast, so larger networks are rejected.
MAX_POOLS = 200_000
# A pool gets top-up rounds while its shortfall exceeds this fraction of its allocated words.
MAX_SHORTFALL = 0.01
# Maximum documents tried per round after the first one that does not fit. The rest are deferred to the next round.
_GAP_TRIALS = 256

_POOL_SCHEMA = "sources array<string>, pool long, pool_size long, drawn long, takers array<string>, ends array<long>"


@dataclass(frozen=True)
class Mix:
    """``documents`` has ``doc_id``, ``sources``, ``size``, ``copies`` and ``counted_for`` (the source of each copy).
    ``sources`` has one row per ``source`` with its ``source_size``, ``target`` and ``routed`` (allocated words).
    """

    documents: DataFrame
    sources: DataFrame


def cycle_weights(*weights: float) -> Weights:
    """Assign the weights to sources round-robin, in code-point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample copies of documents (``doc_id``, ``sources``, ``size``) that add up to ``share`` of the total size.

    Each copy is attributed to one of its document's sources, and no document has more than ``max_passes`` copies. A
    source is allocated less than its target only if overlapping sources exhaust its documents. A pool never exceeds
    its allocation, and falls short by more than :data:`MAX_SHORTFALL` only if no further copy of its documents fits.
    The result depends on ``seed``, but not on row order or partitioning.

    Null is treated as a regular source, and a source without a weight gets no allocation. Documents with no sources or
    a null or zero size get no copies. Rows with a null id are dropped, and duplicate ids keep the largest row.
    """
    source_set = F.sort_array(F.array_distinct(F.coalesce("sources", F.array())))
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sized = write_scratch_table(
        docs.select("doc_id", source_set.alias("sources"), size.alias("size"))
    )
    sized = deduplicate_by_id(sized, greatest="size")

    pools = _collect_pool_sizes(sized)
    source_sizes = Counter()
    for pool, pool_size in pools.items():
        source_sizes.update(dict.fromkeys(pool, pool_size))
    sources = sorted(source_sizes, key=_source_sort_key)
    budget = share * sum(pools.values())
    targets = compute_capped_targets(
        source_sizes,
        weights(sources) if callable(weights) else weights,
        budget,
        max_passes,
    )
    flow = solve_min_cost_flow(
        pools, {source: round(target) for source, target in targets.items()}, max_passes
    )

    routed = Counter()
    for allocation in flow.values():
        routed.update(allocation)
    report = [
        (source, source_sizes[source], targets[source], routed[source])
        for source in sources
    ]
    report_schema = "source string, source_size long, target double, routed long"
    documents = _draw_documents(sized, pools, flow, max_passes, seed)
    return Mix(documents, create_local_df(docs.sparkSession, report, report_schema))


def _source_sort_key(source: Source) -> tuple:
    return source is None, source or ""


def _collect_pool_sizes(sized: DataFrame) -> dict[Pattern, int]:
    totals = sized.groupBy("sources").agg(F.sum("size")).take(MAX_POOLS + 1)
    if len(totals) > MAX_POOLS:
        raise ValueError(
            f"The documents have more than {MAX_POOLS} different sets of sources; use coarser sources."
        )
    return {
        tuple(pool): size
        for pool, size in sorted(
            totals, key=lambda row: list(map(_source_sort_key, row.sources))
        )
    }


@staged
def _draw_documents(
    sized: DataFrame,
    pools: Mapping[Pattern, int],
    flow: Mapping[Pattern, Mapping[Source, int]],
    max_passes: int,
    seed: int,
) -> DataFrame:
    """Sample each pool by cycling through its documents in a seeded order until its allocation is filled."""
    plan = [
        (
            list(pool),
            pool_id,
            max(pools[pool], 1),
            sum(alloc.values()),
            list(alloc),
            list(accumulate(alloc.values())),
        )
        for pool_id, (pool, alloc) in enumerate(flow.items())
    ]
    size, offset, drawn, pool_size = map(
        F.col, ("size", "offset", "drawn", "pool_size")
    )
    full_passes = F.when(size > 0, F.floor(drawn / pool_size)).otherwise(0).cast("int")
    with_plan = sized.join(
        F.broadcast(create_local_df(sized.sparkSession, plan, _POOL_SCHEMA)), "sources"
    ).withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), "doc_id"),
            "copies": full_passes,
            "wanted": drawn % pool_size,
        }
    )
    with_offsets = _add_pool_offsets(with_plan)
    sampled = _increment_copies(with_offsets, _select_first_fit(with_offsets))
    while not (candidates := _find_top_up_candidates(sampled, max_passes)).isEmpty():
        sampled = _increment_copies(
            sampled, _select_first_fit(_add_pool_offsets(candidates))
        )

    def assign_source(midpoint: Column, copy_index: Column) -> Column:
        position = F.least(copy_index * pool_size + midpoint, drawn - 1)
        return F.get("takers", F.size(F.filter("ends", lambda end: end <= position)))

    counted_for = F.transform(
        F.array_repeat(offset + F.floor(size / 2), F.col("copies")), assign_source
    )
    return sampled.select(
        "doc_id", "sources", "size", "copies", counted_for.alias("counted_for")
    )


def _add_pool_offsets(candidates: DataFrame) -> DataFrame:
    """Add each document's ``offset`` within its pool, and ``room``, the word budget remaining at that offset."""
    blocks = OrderedBlocks.cut(candidates, ["pool"], ["copies", "draw", "doc_id"])
    with_offsets = blocks.with_running(sums_before={"offset": F.col("size")}).rows()
    return with_offsets.withColumn("room", F.col("wanted") - F.col("offset")).drop(
        "wanted"
    )


def _select_first_fit(docs: DataFrame) -> DataFrame:
    return (
        docs.filter(F.col("size").between(1, F.col("room")))
        .select("doc_id")
        .unionByName(_select_gap_fillers(docs))
    )


def _increment_copies(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    marked = docs.join(selected_ids.withColumn("more", F.lit(1)), "doc_id", "left")
    return write_scratch_table(
        marked.withColumn(
            "copies", F.col("copies") + F.coalesce("more", F.lit(0))
        ).drop("more")
    )


def _find_top_up_candidates(sampled: DataFrame, max_passes: int) -> DataFrame:
    """Return documents in underfilled pools that are below ``max_passes`` copies and fit the shortfall, ``wanted``."""
    size, copies, drawn, wanted = map(F.col, ("size", "copies", "drawn", "wanted"))
    shortfalls = sampled.groupBy("pool", "drawn").agg(
        (drawn - F.sum(size * copies)).alias("wanted")
    )
    underfilled = shortfalls.filter(wanted > MAX_SHORTFALL * drawn).select(
        "pool", "wanted"
    )
    candidates = sampled.join(F.broadcast(underfilled), "pool").filter(
        (copies < max_passes) & size.between(1, wanted)
    )
    return candidates.select("doc_id", "pool", "size", "copies", "draw", "wanted")


def _select_gap_fillers(docs: DataFrame) -> DataFrame:
    """Greedily select later documents, in offset order, to fill the gap left by the first one that does not fit."""
    size, room = F.col("size"), F.col("room")
    # At most one document per pool crosses the budget boundary, which bounds the broadcast size.
    gaps = docs.filter((room > 0) & (room < size)).select("pool", room.alias("gap"))
    candidates = (
        docs.join(F.broadcast(gaps), "pool")
        .filter((room < 0) & size.between(1, F.col("gap")))
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("pool").orderBy("offset"))
        )
        .filter(F.col("turn") <= _GAP_TRIALS)
        .groupBy("pool", "gap")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "doc_id", "size"))).alias(
                "trials"
            )
        )
    )

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = F.struct(
            (acc.gap - doc.size).alias("gap"),
            F.array_append(acc.taken, doc).alias("taken"),
        )
        return F.when(doc.size <= acc.gap, updated).otherwise(acc)

    selection = F.aggregate(
        "trials", F.struct("gap", F.slice("trials", 1, 0).alias("taken")), add_if_fits
    )
    return candidates.select(F.explode(selection.taken.doc_id).alias("doc_id"))
