"""Tests that jobs limit repeated scans and that the scan optimizations do not change results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hoopledger.analytics import corrections
from hoopledger.operators.changes import compute_upsert_changes
from hoopledger.operators.joins import union_all
from hoopledger.plans.cleaning import transform_exports
from hoopledger.plans.maintenance import merge_fixes
from hoopledger.plans.warehouse import refresh
from hoopledger.plans.warehouse_updates import update_warehouse
from hoopledger.sources.frames import create_local_df
from hoopledger.workspace import Workspace
from tests.support import (
    to_export_format,
    assert_same_rows,
    get_executed_plan,
    make_fix,
    line,
    make_payroll,
    make_raw_df,
    read_tables,
    collect_rows,
    salary,
    write_exports,
    write_tables,
)

# Threshold overrides that force a tiny input through the comparison strategy for each batch size.
BATCH_SIZE_OVERRIDES = {
    "small": {},
    "medium": {"_MAX_LISTED_KEYS": 0, "_HASHES_PER_KEY": 0},
    "large": {"_MAX_LISTED_KEYS": 0, "_HASHES_PER_KEY": 100},
}


@pytest.fixture(params=BATCH_SIZE_OVERRIDES)
def any_delivery_size(request, monkeypatch):
    for name, threshold in BATCH_SIZE_OVERRIDES[request.param].items():
        monkeypatch.setattr(f"hoopledger.operators.changes.{name}", threshold)


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Return a function that runs an action and counts the rows it reads from files, using Spark's event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def count_rows_read(action) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        return sum(
            e["Task Metrics"]["Input Metrics"]["Records Read"]
            for e in events
            if "Task Metrics" in e
        )

    return count_rows_read


@pytest.fixture
def namespace(spark):
    return Workspace(spark).namespace()


@pytest.fixture
def deliver(spark, namespace, tmp_path_factory):
    def merge_batch(**tables) -> list[tuple]:
        return collect_rows(
            update_warehouse(
                spark,
                write_tables(tmp_path_factory.mktemp("delivery"), tables),
                namespace,
            )
        )

    return merge_batch


def make_lines(start: int, stop: int) -> list[dict]:
    return [line(i, player_name=f"P{i}") for i in range(start, stop)]


def test_update_limits_scans_of_target_table_and_batch(deliver, rows_read):
    deliver(
        raw_box_scores=make_lines(0, 10_000),
        box_score_fixes=[make_fix(1, "delete", player_name="P1")],
    )
    small_batch = make_lines(10_000, 10_300)
    large_batch = make_lines(10_300, 20_300)
    fixes = [make_fix(2, "upsert", player_name="P2")]
    # The merge scans the existing rows twice; the report scans them twice for the table and twice for the view.
    assert (
        rows_read(lambda: deliver(raw_box_scores=small_batch, box_score_fixes=fixes))
        < 7 * 10_000
    )
    # A batch as large as the table needs one more table scan, plus seven scans of the batch itself.
    assert (
        rows_read(lambda: deliver(raw_box_scores=large_batch, box_score_fixes=fixes))
        < 15 * 10_000
    )


def test_references_to_updated_table_reuse_one_broadcast(spark, namespace, deliver):
    deliver(raw_box_scores=make_lines(0, 3), box_score_fixes=[make_fix(1, "upsert")])
    union_df = union_all(
        spark.table(f"{namespace}.player_box_scores").select("points") for _ in range(8)
    )
    assert get_executed_plan(union_df).count("+- BroadcastExchange") == 1


def test_incremental_batch_handles_null_keys_duplicates_and_same_batch_fixes(
    spark, namespace, deliver, any_delivery_size
):
    null_keys = {"game_id": None, "player_name": None, "season": None}
    deliver(
        raw_box_scores=[
            line(5),
            line(6, **null_keys),
            line(7, game_id="g2"),
            line(8, game_id="g3"),
        ],
        box_score_fixes=[
            make_fix(1, "upsert", 5, game_id="g2", pts="21"),
            make_fix(2, "delete", 5, game_id="g3"),
        ],
    )
    lines = [
        line(5, pts="1"),
        line(1, **null_keys, pts="2"),
        line(2, game_id="g3"),
        *[line(3, game_id="g4")] * 2,
    ]
    fixes = [
        make_fix(3, "delete", 4, game_id="g2"),
        *[make_fix(4, "upsert", game_id="g4", pts=None) | {"issued_at": None}] * 2,
    ]
    totals = deliver(raw_box_scores=lines, box_score_fixes=fixes)
    assert_same_rows(totals, [(2019, 3, 31, 0, 0, 0), (None, 1, 2, 0, 0, 0)])
    stored_df = spark.table(f"{namespace}.player_box_scores").select(
        "game_id", "points"
    )
    assert_same_rows(
        collect_rows(stored_df), [("g1", 10), (None, 2), ("g2", 21), ("g4", None)]
    )


def test_upsert_keeps_existing_row_on_tie_and_handles_empty_batch(
    spark, any_delivery_size
):
    def compute_changes(incoming_rows: list[tuple]):
        existing_rows = [
            ("tie", 1),
            ("low", 1),
            ("high", 3),
            (None, 1),
            ("unranked", 1),
            ("alone", 1),
        ]
        dfs = [
            create_local_df(spark, rows, "key string, rank int")
            for rows in (existing_rows, incoming_rows)
        ]
        return compute_upsert_changes(*dfs, ["key"], F.col("rank"))

    changes = compute_changes(
        [("tie", 1), ("low", 2), ("high", 2), (None, 2), ("unranked", None), ("new", 0)]
    )
    assert_same_rows(collect_rows(changes.leaving), [("low", 1), (None, 1)])
    assert_same_rows(
        collect_rows(changes.entering),
        [("low", 2), (None, 2), ("unranked", None), ("new", 0)],
    )
    assert compute_changes([]).touched("key").isEmpty()


@pytest.fixture
def export(tmp_path):
    """Return a function that writes raw tables as CSV exports and returns the raw and processed directories."""

    def export_tables(**tables) -> tuple[str, str]:
        raw_tables = read_tables(
            write_tables(tmp_path / "tables", to_export_format(tables))
        )
        return write_exports(tmp_path / "raw", raw_tables), str(tmp_path / "processed")

    return export_tables


def test_refresh_reads_unplayed_lines_once_and_avoids_count_only_scans(
    spark, namespace, export, rows_read
):
    dirs = export(raw_box_scores=make_lines(0, 1000) + [line(0, mins="0")] * 1000)
    # Each played line is read three times from staging and once each from its export, dataset and table.
    assert (
        rows_read(lambda: refresh(spark, *dirs, namespace).collect())
        < 6 * 1000 + 1000 + 100
    )


def test_row_counts_match_datasets_with_null_keys_duplicates_and_empty_exports(
    spark, export
):
    null_key_lines = [
        line(0, game_id=None, player_name=None, mins=mins)
        for mins in (None, "0", "7", "8")
    ]
    raw_dir, processed_dir = export(
        raw_box_scores=[
            *null_key_lines,
            line(0),
            line(0),
            line(0, game_id="g2", mins="9"),
        ],
        raw_salaries=[salary("Ann", "n/a"), salary(None, None)],
        raw_payroll=[
            make_payroll(None, 5),
            make_payroll(None, 5),
            make_payroll("Ants", None),
        ],
    )
    row_counts = collect_rows(transform_exports(spark, raw_dir, processed_dir))
    assert [row[1:] for row in row_counts] == [
        (7, 2, 2, 3),
        (0, 0, 0, 0),
        (2, 2, 0, 0),
        (3, 1, 0, 2),
    ]
    datasets = [spark.read.parquet(f"{processed_dir}/{row[0]}") for row in row_counts]
    assert [dataset.count() for dataset in datasets] == [3, 0, 0, 2]
    assert_same_rows(
        collect_rows(datasets[0].select("game_id", "minutes")),
        [(None, 7.0), ("g1", 30.0), ("g2", 9.0)],
    )


def create_lines_table(spark, rows: list[dict]):
    cleaned_df = corrections.prepare_lines(make_raw_df(spark, "raw_box_scores", rows))
    return Workspace(spark).seeded_table("lines", cleaned_df, corrections.LINE_KEY)


def apply_fixes(table, fixes: list[dict]) -> None:
    merge_fixes(table, make_raw_df(table.spark, "box_score_fixes", fixes))


def test_merge_fixes_does_not_scan_exported_lines(spark, rows_read):
    table = create_lines_table(spark, make_lines(0, 10_000))
    upserts = [
        make_fix(i, "upsert", 2, player_name=f"P{i}", pts="11") for i in range(300)
    ]
    late_deletes = [
        make_fix(1000 + i, "delete", 1, player_name=f"P{i}") for i in range(100, 400)
    ]
    assert rows_read(lambda: apply_fixes(table, upserts)) < 5000
    assert rows_read(lambda: apply_fixes(table, late_deletes)) < 5000
    active_df = corrections.get_active_lines(table.read())
    assert_same_rows(
        collect_rows(active_df.groupBy("points").count()), [(10, 9600), (11, 300)]
    )


@pytest.mark.parametrize(
    "lacks, points",
    [(["issued_at"], 1), (["fix_id"], 1), (["issued_at", "fix_id"], 10)],
)
def test_fix_requires_timestamp_or_id_to_override_exported_line(spark, lacks, points):
    table = create_lines_table(
        spark, [line(1), line(2, game_id=None), line(3, game_id="g2")]
    )
    apply_fixes(table, [make_fix(1, "delete", 9, game_id="g2")])
    table.compact()
    fixes = [
        make_fix(2 + i, "upsert", game_id=game_id, pts="1")
        for i, game_id in enumerate(["g1", "g2", "g3", None])
    ]
    apply_fixes(table, [row | dict.fromkeys(lacks) for row in fixes] * 2)
    apply_fixes(table, [])
    active_df = corrections.get_active_lines(table.read()).select("game_id", "points")
    assert_same_rows(collect_rows(active_df), [("g1", points), (None, 10), ("g3", 1)])
