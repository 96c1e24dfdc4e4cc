"""Compute per-source quotas and fill them at minimum cost from document pools shared between sources."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]

# Number of segments per pass in the piecewise-linear cost of repeating a pool.
STEPS_PER_PASS = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: int,
) -> dict[Source, float]:
    """Split ``budget`` by weight, capping each source at ``max_passes`` times its size and redistributing excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            float(max_passes * sizes[source]),
            budget * weights[source] / remaining_weight,
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def solve_min_cost_flow(
    pools: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute a min-cost max-flow from ``pools`` (sizes keyed by source set) to the per-source ``quotas``.

    A pool's cost is its size times the square of its number of passes, linearly interpolated between steps. Each pool
    is thus a set of parallel arcs of increasing cost, and all other arcs have zero cost. Successive shortest paths
    reduces to taking the arcs in cost order and pushing their capacity along any augmenting path to an unfilled quota.
    """
    graph = _ResidualGraph(pools, quotas)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pool, size in pools.items():
            capacity = size * step // STEPS_PER_PASS - sum(graph.flow[pool].values())
            while capacity and (path := graph.path_to_unfilled_quota(pool)):
                capacity -= graph.push(path, capacity)
    return graph.flow


class _ResidualGraph:
    """Residual graph of the flow network. An augmenting path is a list of (pool, source) arcs: each pool increases
    its flow to that source, and reduces its flow to the previous source by the same amount.
    """

    def __init__(self, pools: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pool: dict.fromkeys(pool, 0) for pool in pools}
        self.pools_of: dict[Source, list[Pattern]] = {}
        for pool in pools:
            for source in pool:
                self.pools_of.setdefault(source, []).append(pool)
        self.unfilled = {source: quotas.get(source, 0) for source in self.pools_of}
        self.dead_ends: set[Source] = set()

    def path_to_unfilled_quota(
        self, start_pool: Pattern
    ) -> list[tuple[Pattern, Source]] | None:
        visited = set(start_pool) - self.dead_ends
        queue = deque(
            [(start_pool, source)] for source in start_pool if source in visited
        )
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if self.unfilled[source]:
                return path
            for pool in self.pools_of[source]:
                unvisited = [
                    other
                    for other in pool
                    if other not in visited and other not in self.dead_ends
                ]
                if self.flow[pool][source]:
                    visited.update(unvisited)
                    queue.extend([*path, (pool, other)] for other in unvisited)
        self.dead_ends |= visited
        return None

    def push(self, path: list[tuple[Pattern, Source]], capacity: int) -> int:
        reverse_arcs = [(pool, source) for (_, source), (pool, _) in pairwise(path)]
        amount = min(
            capacity,
            self.unfilled[path[-1][1]],
            *[self.flow[pool][source] for pool, source in reverse_arcs],
        )
        for arcs, delta in ((path, amount), (reverse_arcs, -amount)):
            for pool, source in arcs:
                self.flow[pool][source] += delta
        self.unfilled[path[-1][1]] -= amount
        return amount
