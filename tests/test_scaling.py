"""Tests for the physical plan and scratch storage properties that large-scale runs depend on."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from hoopledger.plans import audits, inputs, league, pay, players, salary_models, teams
from hoopledger.scratch import (
    CHECKPOINT_SETTING,
    scratch_scope,
    get_scratch_root,
    write_scratch_table,
)
from hoopledger.session import run_concurrently
from tests.support import get_executed_plan, line, settings, write_tables

# The JVM does not JIT-compile methods whose bytecode exceeds this size; they stay interpreted.
JIT_LIMIT = 8000

# Disable auto-broadcast and treat partitions of a few kilobytes as skewed, so small tables behave like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def test_report_prunes_columns_and_deduplicates_before_shuffle(
    spark, small_dir, capsys
):
    players.home_away_splits(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    )
    assert scanned_columns == {
        "row_idx",
        "season",
        "game_id",
        "player_name",
        "matchup",
        "wl",
        "mins",
        "fga",
        "fta",
        "pts",
    }
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        pay.value_leaders,
        players.season_leaders,
        players.teammate_pairs,
        players.rolling_player_form,
        teams.game_results,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, job
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        inputs.lines,
        inputs.stats,
        players.player_season_averages,
        league.league_trends,
        audits.stat_coverage_by_season,
    ],
)
def test_generated_code_stays_within_jit_limit(spark, small_dir, capsys, job):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(spark, small_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_LIMIT
    )


@pytest.mark.parametrize(
    "job",
    [
        pay.player_stats_with_salary,
        pay.prorated_stint_salaries,
        salary_models.salary_training_set,
    ],
)
def test_salary_join_splits_skewed_player_key(spark, tmp_path, job):
    stint_ids = range(2000)
    stint_row = {"player": "Ann", "season": "2019", "g": "30", "mp": "30"}
    salary_row = {
        "player_name": "Ann",
        "season_start_year": "2019",
        "salary": "5",
        "inflation_adj_salary": "5",
    }
    tables = {
        "raw_box_scores": [line(i, game_id=f"g{i}", team=f"T{i}") for i in stint_ids],
        "raw_season_stats": [
            stint_row | {"row_idx": i, "tm": f"T{i}"} for i in stint_ids
        ],
        "raw_salaries": [salary_row | {"row_idx": 0}],
    }
    with settings(spark, LARGE_SCALE_CONF):
        assert "SortMergeJoin(skew=true)" in get_executed_plan(
            job(spark, write_tables(tmp_path, tables))
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        tables = run_concurrently(
            spark, write_scratch_table, [spark.range(1), spark.range(2)]
        )
        paths = [
            Path(table.inputFiles()[0].removeprefix("file://")) for table in tables
        ]
        assert all(
            path.exists() and path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            for path in paths
        )
    assert not any(path.exists() for path in paths)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(cluster_session)
