"""Streams give the batch result however rows arrive, and resume from their checkpoint after a stop."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hoopledger.sources.stored_table import StoredTable
from hoopledger.streaming import box_scores, fixes, monitors, trends
from tests.support import (
    assert_matches_named_query,
    list_parquet_files,
    line,
    count_parquet_rows,
    collect_rows,
    write_tables,
)

STREAMS = (
    box_scores.stream_clean_box_scores,
    box_scores.stream_league_trends,
    box_scores.stream_game_results,
    fixes.stream_box_score_fixes,
    monitors.stream_filing_delays,
    monitors.stream_playing_spells,
)


def inject_failure_after_first_write(patch):
    def stopping(write):
        def write_and_stop(table, rows):
            write(table, rows)
            raise InterruptedError

        return write_and_stop

    for name in ("apply", "overwrite"):
        patch.setattr(StoredTable, name, stopping(getattr(StoredTable, name)))


@pytest.mark.parametrize("stream", STREAMS)
def test_shuffled_deliveries_and_a_stop_change_nothing(
    spark, odd_tables, tmp_path, monkeypatch, stream
):
    def deliver(half: int) -> str:
        return write_tables(
            tmp_path / "data",
            {name: rows[half::2] for name, rows in odd_tables.items()},
            str(half),
        )

    out_dir = str(tmp_path / "out")
    stream(spark, deliver(0), out_dir)
    data_dir = deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        inject_failure_after_first_write(patch)
        stream(spark, data_dir, out_dir)
    assert_matches_named_query(
        stream(spark, data_dir, out_dir), stream.__name__, data_dir
    )


@pytest.mark.parametrize(
    "stop_at", ["live_league_trends_players", "league_trend_lines"]
)
def test_trends_follow_a_line_into_another_season_without_reading_the_rest(
    spark, tmp_path, monkeypatch, stop_at
):
    def apply_and_stop(table, change):
        apply(table, change)
        if table.path.endswith(stop_at):
            raise InterruptedError

    def counting_sums(lines):
        summed.append(lines.count())
        return season_sums(lines)

    apply = StoredTable.apply
    season_sums = trends._season_sums
    summed = []
    out = tmp_path / "out"
    first = [
        line(number, player_name=f"P{number}", fg_pct="0.4994999")
        for number in range(5, 50)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        {"raw_box_scores": [*first, line(3, season="1999", fg_pct="1e300")]},
    )
    box_scores.stream_league_trends(spark, data_dir, str(out))
    before = list_parquet_files(out)

    write_tables(
        tmp_path / "data",
        {"raw_box_scores": [line(1, pts="56", fg_pct="0.4995045")]},
        "later",
    )
    monkeypatch.setattr(trends, "_season_sums", counting_sums)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoredTable, "apply", apply_and_stop)
        box_scores.stream_league_trends(spark, data_dir, str(out))
    result = box_scores.stream_league_trends(spark, data_dir, str(out))
    assert collect_rows(result) == [
        (2019, 46, 46, 11.0, None, None, 0.5, None, None, None)
    ]
    assert (
        max(summed) == 1
        and count_parquet_rows(out, list_parquet_files(out) - before) == 6
    )


def test_a_stateful_stream_writes_one_file_per_small_partition(
    spark, odd_dir, tmp_path
):
    monitors.stream_playing_spells(spark, odd_dir, str(tmp_path))
    partitions = [
        name.split("/")[1]
        for name in list_parquet_files(tmp_path / "live_playing_spells")
    ]
    assert len(partitions) == len(set(partitions)) > 1


def test_a_late_line_joins_two_spells_and_batches_leave_no_scratch_tables(
    spark, tmp_path
):
    def spells_after(part: str, *days: str) -> list[tuple]:
        lines = [line(0, game_date=day) for day in days]
        data_dir = write_tables(tmp_path / "data", {"raw_box_scores": lines}, part)
        return collect_rows(
            monitors.stream_playing_spells(spark, data_dir, str(tmp_path / "out"))
        )

    scratch = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(scratch.glob("*/*"))
    assert len(spells_after("early", "1969-12-01", "1970-01-12")) == 2
    assert spells_after("late", "1969-12-22", "DEC 01, 1969") == [
        ("Ann", date(1969, 12, 1), date(1970, 1, 12), 3)
    ]
    assert set(scratch.glob("*/*")) <= before


def test_a_stream_with_an_interval_takes_new_files_until_it_is_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {"raw_box_scores": [line(0)]})
    write_tables(tmp_path / "upload", {"raw_box_scores": [line(1), line(2)]}, "later")
    later = "raw_box_scores.parquet/later.parquet"
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            monitors.stream_filing_delays,
            spark,
            data_dir,
            str(tmp_path / "out"),
            "1 second",
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "data" / later).hardlink_to(tmp_path / "upload" / later)
            query.processAllAvailable()
        finally:
            query.stop()
    assert [week.filed_lines for week in job.result().collect()] == [3]
