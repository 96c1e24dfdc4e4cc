"""Tests comparing the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from hoopledger.operators import ranking
from hoopledger.operators.components import connected_components
from hoopledger.operators.cooccurrence import find_shared_memberships
from hoopledger.operators.dedupe import (
    deduplicate_by_key,
    filter_and_deduplicate,
    find_duplicate_keys,
)
from hoopledger.operators.fuzzy import join_within_one_edit
from hoopledger.operators.joins import null_safe_join, salted_join
from hoopledger.operators.neighbours import find_nearest_neighbours
from hoopledger.operators.ordered import OrderedBlocks
from hoopledger.operators.ridge import fit_ridge
from hoopledger.sources.frames import create_local_df
from tests.support import assert_same_rows, collect_rows, settings

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "12"}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = rng.choices(["hot", "warm", None, "cold"], weights=[30, 6, 3, 1], k=150) + [
        "single"
    ]
    return [
        (key, step, rng.choice([None, 0, 5, 5, 5, rng.randrange(40)]))
        for step, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def skewed(spark, records):
    return create_local_df(
        spark, records, "key string, step int, value int"
    ).repartition(4)


def test_deduplicate_by_key_treats_null_as_a_key(skewed, records):
    first_by_key = {row[0]: row for row in reversed(records)}
    assert_same_rows(
        collect_rows(deduplicate_by_key(skewed, ["key"], "step")), first_by_key.values()
    )


def test_filter_and_deduplicate_filters_first_and_reports_counts(skewed, records):
    valid_rows = [row for row in records if row[2]]
    observation = Observation()
    first_by_key = {row[0]: row for row in reversed(valid_rows)}
    deduplicated_df = filter_and_deduplicate(
        skewed, ["key"], "step", F.col("value") > 0, observation
    )
    assert_same_rows(collect_rows(deduplicated_df), first_by_key.values())
    assert observation.get == {
        "seen": len(records),
        "wanted": len(valid_rows),
        "kept": len(first_by_key),
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, skewed, how):
    duplicate_keys_df = find_duplicate_keys(skewed, ["key"])
    with settings(
        spark, MANY_PARTITIONS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = salted_join(
            skewed, duplicate_keys_df, ["key"], "copies", "step", how, hot_key_rows=5
        )
        joined_rows = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        collect_rows(null_safe_join(skewed, duplicate_keys_df, ["key"], how)),
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 3


def test_ordered_blocks_match_window_partitioned_by_key(spark, skewed):
    def build_window_columns(window):
        # The window frame's lookback exceeds the block size.
        return {
            "recent": F.sum("value").over(window.rowsBetween(-20, 0)),
            "next": F.lead("step", 2).over(window),
        }

    value = F.col("value")
    key_window = Window.partitionBy("key").orderBy("step")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_columns = {
        "sum": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "best": F.max(value).over(preceding_window),
        "total": F.sum(value).over(Window.partitionBy("key")),
    }
    with settings(spark, MANY_PARTITIONS_CONF):
        blocks = OrderedBlocks.cut(skewed, ["key"], ["step"])
        max_partition_rows = (
            blocks.rows()
            .groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        windowed_blocks = blocks.with_neighbours(
            build_window_columns, before=20, after=2
        )
        result = collect_rows(
            windowed_blocks.with_running(
                {"sum": value}, {"best": value}, {"total": value}
            ).rows()
        )
    assert max_partition_rows < 20
    assert_same_rows(
        result,
        collect_rows(
            skewed.withColumns(build_window_columns(key_window) | running_columns)
        ),
    )


def test_rank_counts_handle_ties_spanning_blocks(spark, skewed, records):
    non_null_rows = [row for row in records if row[2] is not None]

    def expected_counts(key, value):
        group_values = [
            other for other_key, _, other in non_null_rows if other_key == key
        ]
        return (
            sum(other < value for other in group_values),
            group_values.count(value),
            len(group_values),
        )

    with settings(spark, MANY_PARTITIONS_CONF):
        result = collect_rows(ranking.with_rank_counts(skewed, ["key"], "value"))
    assert len(result) == len(records)
    assert_same_rows(
        [row for row in result if row[2] is not None],
        [row + expected_counts(row[0], row[2]) for row in non_null_rows],
    )


def test_quantiles_and_gini_are_exact(spark, skewed, records):
    expected = []
    for key in {key for key, _, value in records if value}:
        values = np.array(
            [value for other_key, _, value in records if other_key == key and value]
        )
        gini = np.abs(values[:, None] - values).sum() / (2 * len(values) * values.sum())
        expected.append(
            (key, *np.quantile(values, [0, 0.5, 0.93, 1]).tolist(), float(gini))
        )
    aggregations = [
        *[ranking.quantile("value", q) for q in (0, 0.5, 0.93, 1)],
        ranking.gini("value"),
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        distribution_df = ranking.compute_distribution(
            skewed.filter("value > 0"), ["key"], "value"
        )
        result = collect_rows(distribution_df.groupBy("key").agg(*aggregations))
    assert_same_rows(result, expected)


def test_filter_top_ranks_keeps_ties(spark):
    scores_df = create_local_df(
        spark, [("a", value) for value in (9, 7, 7, 7, 3)], "key string, value int"
    )
    expected = [("a", 9, 1), *[("a", 7, 2)] * 3]
    assert_same_rows(
        collect_rows(ranking.filter_top_ranks(scores_df, ["key"], "value", "place", 2)),
        expected,
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = [(1, f"c{i}", f"c{i + 1}") for i in range(60)]
    star = [(1, "hub", f"s{i}") for i in range(20)]
    edges_df = create_local_df(
        spark,
        [*chain, *star, *star, (1, "x", "x"), (2, "c0", "hub")],
        "graph int, a string, b string",
    )
    labels = connected_components(edges_df, ["graph"], "a", "b").toPandas()
    components = {
        (graph, frozenset(nodes))
        for (graph, _), nodes in labels.groupby(["graph", "component"])["node"]
    }
    assert len(labels) == 61 + 21 + 1 + 2
    assert components == {
        (1, frozenset(f"c{i}" for i in range(61))),
        (1, frozenset(["hub", *[f"s{i}" for i in range(20)]])),
        (1, frozenset(["x"])),
        (2, frozenset(["c0", "hub"])),
    }


@pytest.mark.parametrize("max_plain_group", [4, 100])
def test_finds_all_frequent_pairs_with_and_without_oversized_groups(
    spark, max_plain_group
):
    rng = random.Random(2)
    groups = [
        sorted(rng.sample(range(25), size))
        for size in [25, 20, 15, 12, 9, 7, 1, *[3, 4] * 20]
    ]
    members_df = create_local_df(
        spark,
        [(m, g) for g, members in enumerate(groups) for m in members],
        "member int, team int",
    )
    pairs_df = (
        find_shared_memberships(members_df, "member", ["team"], 4, max_plain_group)
        .groupBy("a.member", "b.member")
        .count()
    )
    expected = Counter(pair for members in groups for pair in combinations(members, 2))
    assert_same_rows(
        collect_rows(pairs_df.filter("count >= 4")),
        [(*pair, n) for pair, n in expected.items() if n >= 4],
    )


def test_fuzzy_join_finds_all_matches_within_one_edit(spark):
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
        )

    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("aß𠮷", repeat=length)
    ]
    left_df = create_local_df(
        spark,
        [(1, word) for word in words * 2] + [(2, "a"), (1, None)],
        "key int, one string",
    )
    right_df = create_local_df(
        spark, [(1, word) for word in words], "key int, other string"
    )
    expected = [
        (1, a, b, edit_distance(a, b))
        for a in words
        for b in words
        if edit_distance(a, b) <= 1
    ]
    assert_same_rows(
        collect_rows(join_within_one_edit(left_df, "one", right_df, "other", ["key"])),
        expected,
    )


@pytest.mark.parametrize("count, shift", [(900, 9), (1500, 0), (4, 0)])
def test_finds_nearest_neighbours_with_duplicate_vectors_and_skewed_owners(
    spark, count, shift
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(count, 4))
    vectors[: count // 3] = vectors[0]
    owners = np.where(np.arange(count) % 3, np.arange(count), 0)
    vectors[owners == 0] += shift
    records = zip(range(count), map(str, owners), vectors.tolist())
    points_df = create_local_df(
        spark, records, "id long, owner string, vector array<double>"
    )
    neighbours = (
        find_nearest_neighbours(points_df, 5).toPandas().sort_values(["id", "place"])
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[owners[:, None] == owners] = np.inf
    nearest_distances = np.sort(distances)[:, :5]
    assert not neighbours.duplicated(["id", "neighbour"]).any()
    assert (
        np.bincount(neighbours["id"]).tolist()
        == np.isfinite(nearest_distances).sum(axis=1).tolist()
    )
    assert (
        np.mean(
            neighbours["distance"] <= nearest_distances[neighbours["id"], -1] + 1e-9
        )
        > 0.95
    )
    np.testing.assert_allclose(
        neighbours["distance"],
        distances[neighbours["id"], neighbours["neighbour"]],
        atol=1e-9,
    )


def test_fit_ridge_matches_closed_form_solution_with_sliced_keys(spark):
    rng = np.random.default_rng(4)
    terms = []
    expected = []
    for problem, num_equations in (("small", 2), ("oversized", 30)):
        weights, targets = (
            rng.normal(size=(num_equations, 3)),
            rng.normal(size=num_equations) * 10,
        )
        terms += [
            (problem, e, u, weights[e, u], targets[e])
            for e in range(num_equations)
            for u in range(3)
        ]
        solution = np.linalg.solve(
            weights.T @ weights + 2 * np.eye(3), weights.T @ targets
        )
        expected += [
            (problem, unknown, value) for unknown, value in enumerate(solution.tolist())
        ]
    terms_df = create_local_df(
        spark,
        terms,
        "problem string, equation int, unknown int, weight double, target double",
    )
    assert_same_rows(
        collect_rows(fit_ridge(terms_df, "problem", 2.0, 1e-9, slice_terms=2)), expected
    )
