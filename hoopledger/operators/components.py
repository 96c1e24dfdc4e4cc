"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.scratch import write_scratch_table


def connected_components(
    edges: DataFrame, keys: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label every ``node`` with a ``component``, a representative node of its connected component.

    Each value of the non-null ``keys`` defines a separate graph. In each iteration, a node merges into the node with
    the lowest hash among itself and its neighbours. Random ordering removes a constant fraction of the nodes for any
    graph shape, so even a long chain converges in O(log n) iterations. Each ordering is used for two iterations,
    enough to contract any star. The first ordering uses the node IDs instead of hashes.
    """
    both_directions = F.stack(F.lit(2), src_col, dst_col, dst_col, src_col).alias(
        "node", "peer"
    )
    active_edges = write_scratch_table(edges.select(*keys, both_directions).distinct())
    mappings = []
    while not mappings or not active_edges.isEmpty():
        mappings.append(
            write_scratch_table(
                _choose_representatives(active_edges, keys, seed=len(mappings) // 2)
            )
        )
        active_edges = write_scratch_table(
            _contract_edges(active_edges, mappings[-1], keys)
        )
    return reduce(
        lambda acc, mapping: _propagate_labels(mapping, acc, keys), reversed(mappings)
    )


def label_components_by_min_node(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Like :func:`connected_components` for one graph, with the smallest node of each ``component`` as its label."""
    labelled = write_scratch_table(connected_components(edges, [], src_col, dst_col))
    min_nodes = labelled.groupBy("component").agg(F.min("node").alias("_smallest"))
    return labelled.join(prepare_skew_join_lookup(min_nodes), "component").select(
        "node", F.col("_smallest").alias("component")
    )


def _choose_representatives(
    edges: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    if seed == 0:
        return edges.groupBy(*keys, "node").agg(
            F.min(F.least("node", "peer")).alias("component")
        )
    node, peer = (
        F.struct(F.xxhash64(F.lit(seed), col).alias("draw"), F.col(col).alias("name"))
        for col in ("node", "peer")
    )
    return edges.groupBy(*keys, "node").agg(
        F.min(F.least(node, peer))["name"].alias("component")
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("node", "peer"):
        edges = edges.join(
            representatives.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges.filter(F.col("node") != F.col("peer")).distinct()


def _propagate_labels(
    labels: DataFrame, later_labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Resolve one iteration's labels to the final labels assigned by later iterations."""
    final_labels = later_labels.select(
        *keys, F.col("node").alias("component"), F.col("component").alias("_final")
    )
    joined = labels.join(final_labels, [*keys, "component"], "left")
    return joined.select(
        *keys, "node", F.coalesce("_final", "component").alias("component")
    )
