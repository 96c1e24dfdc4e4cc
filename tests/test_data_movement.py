"""Tests that jobs limit shuffle and broadcast volume, and that these optimisations do not change results."""

from __future__ import annotations

import random
from contextlib import suppress
from datetime import datetime
from pathlib import Path
from threading import Event, Thread

import numpy as np
import pytest

from hoopledger.analytics import elo, history, people, quality
from hoopledger.models import outlook
from hoopledger.operators.neighbours import find_nearest_neighbours
from hoopledger.operators.ridge import fit_ridge
from hoopledger.operators.sieve import bloom_split
from hoopledger.plans import (
    audits,
    cleaning,
    dashboard,
    maintenance,
    players,
    warehouse,
)
from hoopledger.plans.end_to_end import exports_to_rankings
from hoopledger.plans.warehouse_updates import update_warehouse
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import BOX_SCORES, LAYOUTS
from hoopledger.streaming.box_scores import stream_clean_box_scores
from hoopledger.workspace import Workspace
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    get_executed_plan,
    make_fix,
    make_game,
    line,
    make_raw_df,
    read_tables,
    count_parquet_rows,
    collect_rows,
    settings,
    make_stint,
    write_exports,
    write_tables,
)


def test_person_id_resolution_does_not_broadcast(spark):
    stints = [("Ann Lee", 2019, "AAA", 25), ("Ann Lea", 2019, "AAA", None)]
    stats_df = write_scratch_table(
        create_local_df(
            spark, stints, "player_name string, season int, team string, age int"
        )
    )
    result_df = people.resolve_person_ids(stats_df, stats_df, stats_df)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert [row.person_id for row in result_df.collect()] == ["annlee:1994"] * 6


@pytest.fixture
def shuffled(spark):
    """Yield a function that returns the shuffle bytes written since the test began."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    local_dirs, file_sizes, stop_event = list(map(Path, local_dirs)), {}, Event()

    def measure_shuffle_bytes() -> int:
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(file_sizes.copy().values())

    def poll_shuffle_files() -> None:
        # Poll because Spark deletes the files of completed shuffles on garbage collection.
        while not stop_event.wait(0.2):
            measure_shuffle_bytes()

    baseline_bytes = measure_shuffle_bytes()
    Thread(target=poll_shuffle_files).start()
    yield lambda: measure_shuffle_bytes() - baseline_bytes
    stop_event.set()


@pytest.fixture(scope="module")
def bulky_lines():
    """Return 1,001 box-score rows, including one duplicate key, with synthetic game IDs totalling about 1 MB."""
    rng = random.Random(0)
    lines = [
        line(i, game_id=rng.randbytes(500).hex(), filed_at=datetime(2001, 1, 1))
        for i in range(1000)
    ]
    return [*lines, line(1000, game_id=lines[0]["game_id"], pts="11")]


@pytest.fixture(scope="module")
def bulky_dir(bulky_lines, tmp_path_factory):
    fixes = [make_fix(1, "upsert", game_id=bulky_lines[1]["game_id"], player_name="Bo")]
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        {"raw_box_scores": bulky_lines, "box_score_fixes": fixes},
    )


@pytest.fixture
def with_little_shuffle(spark, bulky_dir, shuffled):
    """Return a job runner that disables auto-broadcast joins and asserts under 200 kB (20% of input) is shuffled."""

    def run_job(job) -> list[tuple]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            rows = collect_rows(job(spark, bulky_dir))
        assert shuffled() < 200_000
        return rows

    return run_job


def test_bloom_split_matches_null_and_mixed_type_keys_and_excludes_non_matches(spark):
    df = create_local_df(spark, [(None,), *[(i,) for i in range(1000)]], "key long")
    candidates_df, unmatched_df = bloom_split(
        df, create_local_df(spark, [(None,), (7,), (7,), (-1,)], "key int")
    )
    assert_same_rows(collect_rows(candidates_df), [(None,), (7,)])
    assert unmatched_df.count() == 999


def test_player_impact_skips_distributed_solver_for_typical_season(run, monkeypatch):
    monkeypatch.delattr("hoopledger.operators.ridge._multiply")
    result_df = run(
        players.adjusted_player_impact,
        raw_box_scores=make_game("g1", "A", "B", 22, 10, mins=48),
    )
    assert_same_rows(
        collect_rows(result_df),
        [(2019, "A", 1, 48.0, 101.0), (2019, "B", 1, 48.0, 99.0)],
    )


def test_ridge_solves_problems_below_and_above_single_task_limit(spark):
    terms = [
        (size, equation, 0, 1.0, 6.0) for size in (1, 4) for equation in range(size)
    ]
    terms_df = create_local_df(
        spark,
        terms,
        "problem int, equation int, unknown int, weight double, target double",
    )
    assert_same_rows(
        collect_rows(fit_ridge(terms_df, "problem", 2.0, 1e-9, task_terms=2)),
        [(1, 0, 2.0), (4, 0, 4.0)],
    )


def test_warehouse_update_does_not_shuffle_unchanged_lines(with_little_shuffle):
    rows = with_little_shuffle(
        lambda spark, data_dir: update_warehouse(
            spark, data_dir, Workspace(spark).namespace()
        )
    )
    assert rows == [(2019, 1001, 10_010, 0, 0, 0)]


def test_multi_cell_neighbour_search_has_high_recall_and_bounded_shuffle(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr("hoopledger.operators.neighbours._SHARD_POINTS", 90)
    monkeypatch.setattr("hoopledger.operators.neighbours._SLICE_POINTS", 500)
    vectors = np.random.default_rng(0).normal(size=(3000, 11))
    records = [(i, str(i), vector) for i, vector in enumerate(vectors.tolist())]
    points_df = create_local_df(
        spark, records, "id long, owner string, vector array<double>"
    )
    neighbours = find_nearest_neighbours(points_df, 5, cell_points=60).toPandas()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert (
        len(neighbours)
        == len(neighbours.drop_duplicates(["id", "neighbour"]))
        == 15_000
    )
    assert (
        np.mean(neighbours["distance"] <= kth_distances[neighbours["id"]] + 1e-9) > 0.95
    )
    assert shuffled() < 60 * vectors.nbytes


def test_quarantine_shuffles_only_duplicates(with_little_shuffle):
    assert with_little_shuffle(audits.quarantine_dropped_rows) == [
        ("raw_box_scores", 1000, "duplicate", 0)
    ]


def test_merging_fixes_does_not_shuffle_unchanged_lines(with_little_shuffle):
    assert len(with_little_shuffle(maintenance.merge_box_score_fixes)) == 1001


def test_history_shuffles_only_lines_with_multiple_events(with_little_shuffle):
    assert len(with_little_shuffle(maintenance.box_score_history)) == 1001


def test_history_is_correct_for_hot_keys(spark):
    lines_df = make_raw_df(
        spark,
        "raw_box_scores",
        [line(1), line(2), line(3, game_id="g2"), line(4, game_id="g2")],
    )
    fixes_df = make_raw_df(
        spark,
        "box_score_fixes",
        [
            make_fix(1, "upsert"),
            make_fix(2, "delete", 2),
            make_fix(3, "upsert", 3, pts="7"),
        ],
    )
    versions_df = history.build_line_versions(
        lines_df, fixes_df, hot_key_rows=2
    ).select("game_id", "points", "version_no", "valid_to")
    assert_same_rows(
        collect_rows(versions_df),
        [("g1", 10, 1, datetime(2020, 1, 2)), ("g1", 7, 2, None), ("g2", 10, 1, None)],
    )


def test_updating_averages_shuffles_only_affected_lines(with_little_shuffle):
    assert [
        (row[0], row[-1])
        for row in with_little_shuffle(maintenance.update_season_averages)
    ] == [("Bo", "added")]


def test_conflict_detection_shuffles_only_duplicates(with_little_shuffle):
    assert [row[2:] for row in with_little_shuffle(audits.conflicting_box_scores)] == [
        (2, 2, 0, "points")
    ]


def test_incremental_load_does_not_shuffle_existing_lines(with_little_shuffle):
    assert with_little_shuffle(maintenance.incremental_box_score_load) == [
        (2019, 1000, 0, 0, 1000)
    ]


@pytest.mark.parametrize("task_counts", [300, 10_000])
def test_vectorised_simulation_matches_sql_random_draws_for_any_task_size(
    spark, monkeypatch, task_counts
):
    monkeypatch.setattr(outlook, "_TASK_COUNTS", task_counts)
    schema = "season int, team string, group_team string, games long, wins long"
    standings_df = create_local_df(
        spark, [(2019, "A", "A", 1, 0), (2019, "B", "A", 1, 0)], schema
    )
    schema = "season int, team string, opponent string, is_home boolean, home_chance double, draw long"
    schedule_df = create_local_df(
        spark,
        [(2019, "A", "B", True, 0.3, 77), (2019, "B", "A", False, 0.3, 77)],
        schema,
    )
    home_wins = (
        spark.range(1, 1001)
        .filter("shiftrightunsigned(xxhash64(77L, int(id)), 11) < 0.3D * pow(2, 53)")
        .count()
    )
    result_df = outlook._simulate_first_place_probabilities(
        standings_df, schedule_df, 1000
    )
    assert_same_rows(
        collect_rows(result_df),
        [(2019, "A", home_wins / 1000), (2019, "B", 1 - home_wins / 1000)],
    )


def test_elo_does_not_repeatedly_shuffle_games(spark, shuffled):
    games_df = spark.range(2000).selectExpr(
        *(
            "2019 AS season",
            "date_from_unix_date(int(id div 50)) AS game_date",
            "hash(id) > 0 AS home_won",
        ),
        *("concat('A', id % 50) AS home_team", "concat('B', id % 50) AS away_team"),
    )
    assert len(collect_rows(elo.compute_elo_ratings(games_df))) == 4000
    assert shuffled() < 2000 * 200


def test_dashboard_does_not_shuffle_unique_lines(run, bulky_lines, shuffled):
    lines = [
        line(0, game_id=str(i), matchup=row["game_id"])
        for i, row in enumerate(bulky_lines)
    ]
    assert (
        len(collect_rows(run(dashboard.dashboard_extracts, raw_box_scores=lines))) == 13
    )
    assert shuffled() < 200_000


@pytest.fixture
def export_folders(bulky_dir, tmp_path):
    return write_exports(tmp_path / "raw", read_tables(bulky_dir)), str(
        tmp_path / "processed"
    )


def test_end_to_end_pipeline_shuffles_only_duplicates(
    spark, with_little_shuffle, export_folders, tmp_path
):
    job_args = *export_folders, str(tmp_path / "models"), Workspace(spark).namespace()
    assert with_little_shuffle(lambda *_: exports_to_rankings(spark, *job_args)) == []


def test_refresh_shuffles_only_duplicates(spark, with_little_shuffle, export_folders):
    rows = with_little_shuffle(
        lambda *_: warehouse.refresh(
            spark, *export_folders, Workspace(spark).namespace()
        )
    )
    assert rows == [("player_box_scores", 2019, 1000)]


def test_stream_writes_backlog_without_shuffling_it(with_little_shuffle):
    assert len(with_little_shuffle(stream_clean_box_scores)) == 1000


def test_cleaning_exports_shuffles_only_duplicates(
    spark, with_little_shuffle, export_folders
):
    rows = with_little_shuffle(
        lambda *_: cleaning.transform_exports(spark, *export_folders)
    )
    assert ("player_box_scores", 1001, 0, 1, 1000) in rows


def test_imputation_reuses_training_data_partitioning_for_all_four_stats(
    run, bulky_lines, shuffled
):
    recorded_stats = {"season": 2018, "oreb": 1, "stl": 2, "blk": 3, "tov": 4}
    rows = collect_rows(
        run(
            players.estimate_unrecorded_stats,
            raw_box_scores=[row | recorded_stats for row in bulky_lines],
        )
    )
    assert [row[-4:] for row in rows] == [(1.0, 2.0, 3.0, 4.0)] * 1000
    assert shuffled() < 2_500_000


def test_loading_tables_shuffles_only_duplicates(with_little_shuffle):
    assert ("player_box_scores", 1000) in with_little_shuffle(
        warehouse.load_warehouse_tables
    )


def test_cleaning_shuffles_only_duplicates(with_little_shuffle):
    assert len(with_little_shuffle(cleaning.clean_box_scores)) == 1000


def test_publishing_views_shuffles_only_duplicates(with_little_shuffle):
    assert ("v_player_careers", 1, 12) in with_little_shuffle(
        warehouse.publish_analytics_views
    )


def test_updating_averages_aggregates_affected_stints_before_shuffle(
    spark, run, shuffled
):
    rng = random.Random(0)
    columns = ("mins", "fg_pct", "fg3_pct", "ft_pct")
    lines = [
        line(0, game_id=f"g{i}", **{column: rng.uniform(0.5, 1) for column in columns})
        for i in range(5000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = run(
            maintenance.update_season_averages,
            raw_box_scores=lines,
            box_score_fixes=[make_fix(1, "delete")],
        )
        assert collect_rows(
            result_df.select("games_played", "total_points", "change_kind")
        ) == [(4999, 49_990, "changed")]
    assert shuffled() < 5000 * 25


def test_conflict_detection_shuffles_each_duplicate_only_once(
    spark, run, bulky_lines, shuffled
):
    lines = [*bulky_lines[:500], *[row | {"pts": "11"} for row in bulky_lines[:500]]]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        conflicts = collect_rows(
            run(audits.conflicting_box_scores, raw_box_scores=lines)
        )
    assert sorted(row[2:] for row in conflicts) == [
        (2, 2, i, "points") for i in range(500)
    ]
    assert shuffled() < 1_200_000


def test_conflict_detection_is_correct_for_hot_keys(spark):
    null_key_rows = [
        line(i, game_id=None, player_name=None, pts=pts)
        for i, pts in enumerate(["5", "5.0", None, "6"])
    ]
    keyed_rows = [
        line(4),
        line(5, team="BBB"),
        line(6, game_id="g2"),
        line(7, game_id="g2", pts="10.0"),
    ]
    conflicts_df = quality.find_conflicting_lines(
        make_raw_df(spark, "raw_box_scores", null_key_rows + keyed_rows), hot_key_rows=2
    )
    assert_same_rows(
        collect_rows(conflicts_df),
        [(None, None, 4, 3, 0, "points"), ("Ann", "g1", 2, 2, 4, "team")],
    )


def test_large_incremental_batch_shuffles_only_lines_with_existing_keys(
    spark, run, bulky_lines, shuffled, monkeypatch
):
    monkeypatch.setattr("hoopledger.sources.stored_table._SMALL_CHANGE_ROWS", 100)
    batch = [row | {"filed_at": datetime(2020, 1, 1)} for row in bulky_lines[1:1000]]
    initial_fields = {"filed_at": datetime(2001, 1, 1), "season": "2000"}
    null_key_row = line(0, game_id=None, player_name=None)
    lines = [
        batch[0] | initial_fields,
        *batch,
        null_key_row,
        batch[1] | initial_fields,
        null_key_row | initial_fields,
        bulky_lines[0] | initial_fields,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = collect_rows(
            run(maintenance.incremental_box_score_load, raw_box_scores=lines)
        )
    assert_same_rows(rows, [(2000, 4, 0, 2, 2), (2019, 0, 999, 0, 999)])
    assert shuffled() < 200_000


def test_dashboard_shuffles_each_game_once_across_all_extracts(
    spark, bulky_dir, shuffled
):
    assert ("spending", "team_records", 1, 8) in collect_rows(
        dashboard.dashboard_extracts(spark, bulky_dir)
    )
    assert shuffled() < 1_500_000


def make_league_box_scores(spark, num_leagues: int):
    """Generate box scores for ten games of 200 players per league, with about 100 kB of synthetic names per league."""
    player_id_expr = "id div 2000 * 200 + id % 200"
    name_expr = f"array_join(transform(sequence(1, 4), part -> sha2(concat({player_id_expr}, '/', part), 512)), '')"
    column_exprs = {field.raw: "'1'" for field in BOX_SCORES.fields} | {
        "game_id": "string(id div 200)",
        "player_name": name_expr,
    }
    select_exprs = [f"{expr} AS {column}" for column, expr in column_exprs.items()]
    return spark.range(0, 2000 * num_leagues, 1, 1).selectExpr(
        "id AS row_idx", *select_exprs
    )


def get_table_size_bytes(df) -> int:
    return sum(
        Path(path.removeprefix("file://")).stat().st_size for path in df.inputFiles()
    )


def test_loaded_table_size_scales_linearly_with_high_cardinality_names(spark):
    def measure_loaded_bytes(num_leagues: int) -> int:
        workspace = Workspace(spark)
        for layout in LAYOUTS:
            workspace.write(
                make_league_box_scores(
                    spark, num_leagues if layout is BOX_SCORES else 0
                ),
                layout.dataset,
            )
        loaded_df = warehouse.load_directly(
            spark, workspace.root, workspace.namespace()
        )[BOX_SCORES.dataset]
        assert loaded_df.count() == 2000 * num_leagues
        return get_table_size_bytes(loaded_df)

    assert measure_loaded_bytes(30) < 7 * measure_loaded_bytes(5)


def test_cleaning_exports_does_not_shuffle_lines_with_only_unplayed_duplicates(
    spark, bulky_lines, shuffled, tmp_path
):
    unplayed_rows = [
        row | {"row_idx": -1 - row["row_idx"], "mins": "0"} for row in bulky_lines
    ]
    data_dir = write_tables(
        tmp_path / "tables", {"raw_box_scores": unplayed_rows + bulky_lines}
    )
    raw_dir = write_exports(tmp_path / "raw", read_tables(data_dir))
    rows = collect_rows(
        cleaning.transform_exports(spark, raw_dir, str(tmp_path / "processed"))
    )
    assert ("player_box_scores", 2002, 1001, 1, 1000) in rows
    assert shuffled() < 200_000


@pytest.mark.parametrize(
    "job", [cleaning.clean_box_scores, maintenance.incremental_box_score_load]
)
def test_output_size_scales_linearly_with_high_cardinality_names(spark, tmp_path, job):
    def measure_written_bytes(num_leagues: int) -> int:
        data_dir = tmp_path / f"raw_{num_leagues}"
        out_dir = tmp_path / f"out_{num_leagues}"
        raw_df = make_league_box_scores(spark, num_leagues).selectExpr(
            "*", "timestamp_ntz'2001-01-01' AS filed_at"
        )
        raw_df.write.parquet(f"{data_dir}/raw_box_scores.parquet")
        job(spark, str(data_dir), str(out_dir))
        assert (
            count_parquet_rows(out_dir, list_parquet_files(out_dir))
            == 2000 * num_leagues
        )
        return sum(
            (out_dir / name).stat().st_size for name in list_parquet_files(out_dir)
        )

    assert measure_written_bytes(30) < 7 * measure_written_bytes(5)


@pytest.mark.parametrize(
    "job", [warehouse.publish_analytics_views, warehouse.load_warehouse_tables]
)
def test_loading_season_stats_shuffles_only_duplicate_stints(
    spark, run, bulky_lines, shuffled, tmp_path, job
):
    stints = [
        make_stint(f"P{i}", pos=row["game_id"]) for i, row in enumerate(bulky_lines)
    ]
    stints += [
        make_stint("P0", "2019.0", pts=11),
        make_stint(None, None),
        make_stint(None, "n/a", pts=11),
        make_stint("P1", tm="TOT"),
    ]
    workspace = Workspace(spark, str(tmp_path / "out"))
    collect_rows(
        run(
            lambda spark, data_dir: job(spark, data_dir, workspace.root),
            raw_season_stats=stints,
        )
    )
    assert shuffled() < 200_000
    assert (
        collect_rows(
            spark.table(f"{workspace.namespace()}.player_season_stats").select("points")
        )
        == [(10.0,)] * 1002
    )
