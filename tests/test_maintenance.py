"""Tests for stored tables and maintenance jobs: incremental writes, idempotency and recovery from interruptions."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from hoopledger.analytics import corrections
from hoopledger.analytics.views import STINT_KEY
from hoopledger.operators.changes import filter_by_keys
from hoopledger.plans import maintenance
from hoopledger.scratch import materialize, scratch_scope
from hoopledger.sources import files
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.stored_table import StoredTable
from hoopledger.workspace import Workspace
from tests.support import (
    assert_matches_named_query,
    assert_same_rows,
    list_parquet_files,
    make_fix,
    line,
    make_raw_df,
    count_parquet_rows,
    collect_rows,
    write_tables,
)

OLD_TIMESTAMP = datetime(2001, 1, 1)
INITIAL_ROWS = [("a", 2000, 1), ("b", 2000, 1), ("c", 2001, 1), (None, None, 1)]


def open_lines_table(spark, out_dir):
    empty_lines_df = corrections.prepare_lines(make_raw_df(spark, "raw_box_scores", []))
    return Workspace(spark, out_dir).table(
        maintenance.LINES_TABLE, empty_lines_df, corrections.LINE_KEY
    )


def stop(*_):
    raise InterruptedError


def frame(spark, rows):
    return create_local_df(spark, rows, "key string, season int, value int")


def upsert(table, rows):
    updates_df = frame(table.spark, rows)
    table.upsert(updates_df, keys=updates_df.select("key"))


@pytest.fixture
def table(spark, tmp_path):
    return Workspace(spark, str(tmp_path)).seeded_table(
        "table", frame(spark, INITIAL_ROWS), ["key"]
    )


def test_upsert_writes_only_given_rows_and_can_empty_a_partition(table, tmp_path):
    files_before = list_parquet_files(tmp_path)
    snapshot_df = table.read()
    upsert(table, [("a", 2000, 1), (None, 2001, 2), ("d", 2002, 2)])
    assert (
        files_before < list_parquet_files(tmp_path)
        and count_parquet_rows(tmp_path, list_parquet_files(tmp_path) - files_before)
        == 3
    )
    assert_same_rows(
        collect_rows(table.read()), [*INITIAL_ROWS[:3], (None, 2001, 2), ("d", 2002, 2)]
    )
    assert_same_rows(collect_rows(snapshot_df), INITIAL_ROWS)


def test_compaction_writes_each_row_once_and_does_not_replay_stale_changes(
    table, tmp_path
):
    for value in (2, 3):
        upsert(table, [("a", 2000, value)])
        files_before = list_parquet_files(tmp_path)
        table.compact()
        assert (
            count_parquet_rows(tmp_path, list_parquet_files(tmp_path) - files_before)
            == 4
        )
    upsert(table, [("d", 2000, 1)])
    assert_same_rows(
        collect_rows(table.read()), [("a", 2000, 3), *INITIAL_ROWS[1:], ("d", 2000, 1)]
    )


def test_upsert_triggers_compaction_above_size_threshold(table, tmp_path, monkeypatch):
    monkeypatch.setattr("hoopledger.sources.stored_table._ALLOWANCE_BYTES", 0)
    upsert(table, [("a", 2000, 2)])
    assert (
        count_parquet_rows(
            tmp_path / "table" / "b", list_parquet_files(tmp_path / "table" / "b")
        )
        == 4
    )


def test_uncommitted_writes_are_ignored(spark, table, monkeypatch):
    upsert(table, [("d", 2000, 1)])
    for write in (
        lambda: upsert(table, [("a", 2000, 2), ("x", 2002, 2)]),
        lambda: table.overwrite(frame(spark, [])),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_note", stop)
            write()
        assert_same_rows(collect_rows(table.read()), [*INITIAL_ROWS, ("d", 2000, 1)])
    upsert(table, [("e", 2002, 1)])
    assert_same_rows(
        collect_rows(table.read()), [*INITIAL_ROWS, ("d", 2000, 1), ("e", 2002, 1)]
    )


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    with scratch_scope(spark):
        assert materialize(outer_df).count() == 3
    assert (
        set(checkpoint_dir.glob("*/*")) <= checkpoints_before and outer_df.count() == 3
    )


@pytest.mark.parametrize(
    "copies, pushed",
    [(1, "In(key, [b,c])"), (500, "GreaterThanOrEqual(key,b), LessThanOrEqual(key,c)")],
)
def test_filter_by_keys_pushes_down_in_list_or_range_predicate(
    spark, table, capsys, copies, pushed
):
    filtered_df = filter_by_keys(
        table.read(), create_local_df(spark, [("b",), ("c",)] * copies, "key string")
    )
    filtered_df.explain("formatted")
    assert pushed in capsys.readouterr().out
    assert_same_rows(collect_rows(filtered_df), INITIAL_ROWS[1:3])


def test_incremental_load_keeps_lowest_row_index_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        line(1, game_id="untouched", season="1999", filed_at=OLD_TIMESTAMP),
        line(5, game_id="moved", season="2000", filed_at=OLD_TIMESTAMP),
        line(6, game_id=None, season="2000", filed_at=OLD_TIMESTAMP),
    ]
    incoming_rows = [
        line(4, game_id="moved"),
        line(7, game_id=None),
        line(0, game_id="untouched", mins="0"),
        line(9),
    ]
    data_dir = write_tables(
        tmp_path / "data", {"raw_box_scores": existing_rows + incoming_rows}
    )
    out_dir = str(tmp_path / "out")
    table_dir = Path(out_dir, maintenance.LINES_TABLE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "apply", stop)
        maintenance.incremental_box_score_load(spark, data_dir, out_dir)
    files_before_merge = list_parquet_files(table_dir)

    maintenance.incremental_box_score_load(spark, data_dir, out_dir)
    files_after_merge = list_parquet_files(table_dir)
    rerun_report_df = maintenance.incremental_box_score_load(spark, data_dir, out_dir)
    assert_same_rows(
        collect_rows(rerun_report_df),
        [(1999, 1, 0, 0, 1), (2000, 1, 0, 0, 1), (2019, 2, 0, 0, 2)],
    )
    assert files_before_merge < files_after_merge == list_parquet_files(table_dir)
    assert sorted(
        row.row_idx for row in open_lines_table(spark, out_dir).read().collect()
    ) == [1, 4, 6, 9]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0), (1, 2, 0, 1)])
def test_corrections_take_precedence_regardless_of_batch_order(spark, tmp_path, order):
    lines_table = open_lines_table(spark, str(tmp_path))
    batches = [
        (
            maintenance.merge_delivery,
            "raw_box_scores",
            [line(1), line(2, game_id="g2"), line(3, game_id="g3")],
        ),
        (
            maintenance.merge_fixes,
            "box_score_fixes",
            [make_fix(1, "upsert", 2, pts="40"), make_fix(4, "delete", game_id="g2")],
        ),
        (
            maintenance.merge_fixes,
            "box_score_fixes",
            [make_fix(2, "upsert", 1, pts="7"), make_fix(3, "upsert", game_id="g2")],
        ),
    ]
    for merge, table_name, rows in (batches[index] for index in order):
        merge(lines_table, make_raw_df(spark, table_name, rows))
    active_df = corrections.get_active_lines(lines_table.read()).select(
        "game_id", "points", "fix_id"
    )
    assert_same_rows(collect_rows(active_df), [("g1", 40, 1), ("g3", 10, None)])


def test_merge_applies_only_latest_fix_and_rerun_writes_nothing(spark, tmp_path):
    tables = {
        "raw_box_scores": [line(i, game_id=f"g{i}") for i in range(1, 5)],
        "box_score_fixes": [
            *[make_fix(2, "upsert", day=2, pts="40", season="2018")] * 2,
            make_fix(3, "delete"),
            make_fix(5, "delete", game_id="g2"),
            make_fix(4, "upsert", game_id="g2"),
            make_fix(6, "upsert", game_id="g3", mins="DNP"),
            make_fix(7, "DELETE", game_id="g4"),
            make_fix(8, "upsert", game_id="g5"),
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    files_per_run = []
    for _ in range(2):
        lines_df = maintenance.merge_box_score_fixes(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_same_rows(
            collect_rows(lines_df.select("game_id", "season", "points", "fix_id")),
            [("g1", 2018, 40, 2), ("g4", 2019, 10, None), ("g5", 2019, 10, 8)],
        )
        files_per_run.append(
            list_parquet_files(tmp_path / "out" / maintenance.LINES_TABLE)
        )
    assert files_per_run[0] == files_per_run[1]
    assert_same_rows(
        collect_rows(maintenance.compact_box_scores(spark, str(tmp_path / "out"))),
        [(2018, 1), (2019, 2)],
    )


def test_season_averages_update_incrementally_as_fixes_arrive(spark, tmp_path):
    def run_update() -> list[tuple]:
        report_df = maintenance.update_season_averages(
            spark, str(tmp_path / "data"), str(tmp_path / "out")
        )
        return sorted(
            collect_rows(report_df.select("player_name", "team", "change_kind"))
        )

    tables = {
        "raw_box_scores": [
            line(1),
            line(2, player_name="Bo"),
            line(3, player_name="Cy"),
        ],
        "box_score_fixes": [
            make_fix(1, "upsert", team="BBB"),
            make_fix(2, "upsert", player_name="Bo", pf="5"),
        ],
    }
    write_tables(tmp_path / "data", tables)
    assert run_update() == [("Ann", "AAA", "removed"), ("Ann", "BBB", "added")]
    empty_stints_df = create_local_df(
        spark, [], "player_name string, season int, team string"
    )
    stored_df = (
        Workspace(spark, str(tmp_path / "out"))
        .table("season_averages", empty_stints_df, STINT_KEY)
        .read()
        .drop("season")
    )
    assert_same_rows(
        collect_rows(stored_df), [("Ann", "BBB"), ("Bo", "AAA"), ("Cy", "AAA")]
    )
    assert run_update() == []

    write_tables(
        tmp_path / "data",
        {"box_score_fixes": [make_fix(3, "upsert", day=2, team="CCC")]},
        "later",
    )
    assert run_update() == [("Ann", "BBB", "removed"), ("Ann", "CCC", "added")]


def test_upsert_salary_files_is_idempotent_and_quarantines_invalid_lines(
    spark, odd_dir, tmp_path
):
    first_run_df = maintenance.upsert_salary_files(spark, odd_dir, str(tmp_path))
    assert_matches_named_query(first_run_df, "upsert_salary_files", odd_dir)
    salary_rows = collect_rows(first_run_df.drop("outcome"))
    second_run_df = maintenance.upsert_salary_files(spark, odd_dir, str(tmp_path))
    assert_same_rows(collect_rows(second_run_df.drop("outcome")), salary_rows)
    assert {row.outcome for row in second_run_df.collect()} == {"kept", "confirmed"}
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "quarantine" / "salary_files")
    ).collect()
    assert quarantined_rows and all(
        row.status != "ok" and row.line for row in quarantined_rows
    )
