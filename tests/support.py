"""Test helpers for building raw tables and comparing results."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hoopledger.crosscheck import build_job_statement
from hoopledger.sources.layouts import (
    BOX_SCORES,
    PAYROLL,
    SALARIES,
    SEASON_STATS,
    Layout,
)

Tables = dict[str, list[dict]]

_TIMESTAMP_TYPE = pa.timestamp("us")


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


def _raw_fields(layout: Layout) -> list[tuple]:
    return _string_fields(*[field.raw for field in layout.fields])


SCHEMAS = {
    "raw_box_scores": pa.schema(
        [
            ("row_idx", pa.int64()),
            *_raw_fields(BOX_SCORES),
            ("filed_at", _TIMESTAMP_TYPE),
        ]
    ),
    "raw_season_stats": pa.schema(
        [("row_idx", pa.int64()), *_raw_fields(SEASON_STATS)]
    ),
    "raw_salaries": pa.schema([("row_idx", pa.int64()), *_raw_fields(SALARIES)]),
    "raw_payroll": pa.schema([("row_idx", pa.int64()), *_raw_fields(PAYROLL)]),
    "box_score_fixes": pa.schema(
        [
            ("fix_id", pa.int64()),
            ("issued_at", _TIMESTAMP_TYPE),
            *_string_fields("fix_kind"),
            *_raw_fields(BOX_SCORES),
        ]
    ),
    "salary_files": pa.schema(
        [*_string_fields("file_name", "csv_text"), ("delivered_at", _TIMESTAMP_TYPE)]
    ),
    "player_roster": pa.schema(
        [
            ("player_id", pa.int64()),
            *_string_fields("full_name", "pos"),
            ("height_inches", pa.int32()),
            ("draft_year", pa.int32()),
        ]
    ),
    "team_directory": pa.schema(_string_fields("team_name", "team")),
}

# Synthetic values used to corrupt test rows.
EDGE_CASE_VALUES = (
    None,
    None,
    None,
    "n/a",
    "nan",
    "-3",
    "0",
    " 7 ",
    "2.50",
    "1e1",
    "99999999999",
    'a "b", c',
    "Ünï",
    "TOT",
)


def line(row_idx: int, **overrides) -> dict:
    """Build a raw box-score row for a played game, with optional column overrides."""
    defaults = {
        "season": "2019",
        "game_id": "g1",
        "player_name": "Ann",
        "team": "AAA",
        "game_date": "2019-11-05",
    }
    return {
        "row_idx": row_idx,
        "filed_at": datetime(2019, 11, 6),
        "mins": "30",
        "pts": "10",
        **defaults,
        **overrides,
    }


def make_player_lines(num_games: int, start: int = 0, **overrides) -> list[dict]:
    """Build one player's box-score rows for ``num_games`` daily games, from ``start`` days after 2019-11-01."""
    game_dates = {
        f"g{offset:03}": date(2019, 11, 1) + timedelta(offset)
        for offset in range(start, start + num_games)
    }
    return [
        line(0, **{"game_id": game_id, "game_date": str(day), **overrides})
        for game_id, day in game_dates.items()
    ]


def make_game(
    game_id: str, home: str, away: str, home_points: int, away_points: int, **overrides
) -> list[dict]:
    """Build the home and away box-score rows for a game, each with one player named after the team."""
    sides = [
        (home, f"{home} vs. {away}", home_points, away_points),
        (away, "@", away_points, home_points),
    ]
    return [
        line(
            0,
            game_id=game_id,
            player_name=team,
            team=team,
            matchup=matchup,
            pts=pts,
            wl="LW"[pts > opp_pts],
        )
        | overrides
        for team, matchup, pts, opp_pts in sides
    ]


def make_fix(fix_id: int, kind: str, day: int = 1, **overrides) -> dict:
    """Build a correction record for :func:`line`, issued on the given day of January 2020."""
    return line(0, **overrides) | {
        "fix_id": fix_id,
        "fix_kind": kind,
        "issued_at": datetime(2020, 1, day),
    }


def make_stint(player: str | None, season: int | None = 2019, **overrides) -> dict:
    """Build a raw season-stats row for a regular player, with optional column overrides."""
    defaults = {
        "tm": "AAA",
        "pos": "C",
        "age": 25,
        "g": 20,
        "mp": 10,
        "pts": 10,
        "fg_pct": 1,
        "fg3_pct": 1,
        "efg_pct": 1,
    }
    return {"player": player, "season": season, **defaults, **overrides}


def salary(
    player: str | None, amount, adjusted_amount=None, season: int | None = 2019
) -> dict:
    return {
        "player_name": player,
        "season_start_year": season,
        "salary": amount,
        "inflation_adj_salary": adjusted_amount,
    }


def make_payroll(
    team: str | None, amount, adjusted_amount=None, season: int | None = 2019
) -> dict:
    return {
        "team": team,
        "season_start_year": season,
        "payroll": amount,
        "inflation_adj_payroll": adjusted_amount,
    }


def to_export_format(tables: Mapping[str, Sequence[dict]]) -> Tables:
    """Return the tables with ``row_idx`` assigned in input order and string-column values cast to strings."""

    def cast_string_columns(row: dict, schema: pa.Schema) -> dict:
        string_columns = [field.name for field in schema if field.type == pa.string()]
        return row | {
            name: str(row[name]) for name in string_columns if row.get(name) is not None
        }

    return {
        name: [
            cast_string_columns(row, SCHEMAS[name]) | {"row_idx": row_idx}
            for row_idx, row in enumerate(rows)
        ]
        for name, rows in tables.items()
    }


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create an in-memory DataFrame with a raw table's schema. Columns missing from a row are null."""
    table = pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
    spark_types = {
        pa.string(): "string",
        pa.int32(): "int",
        pa.int64(): "bigint",
        _TIMESTAMP_TYPE: "timestamp_ntz",
    }
    return spark.createDataFrame(
        table,
        ", ".join(f"{field.name} {spark_types[field.type]}" for field in table.schema),
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[dict]], part_name: str = "first"
) -> str:
    """Add one Parquet file to every raw table in ``data_dir``. Tables not in ``tables`` get an empty file."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            table_dir / f"{part_name}.parquet",
        )
    return str(data_dir)


def write_exports(export_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write the four raw tables as CSV exports with an unnamed index, reversed column order and a junk column."""
    titles = {
        BOX_SCORES: "Player Box Scores",
        SEASON_STATS: "Player Stats",
        SALARIES: "Salaries",
        PAYROLL: "Payroll",
    }
    export_dir.mkdir(exist_ok=True)
    for layout, title in titles.items():
        fields = layout.fields[::-1]
        with open(
            export_dir / f"League {title} (1950 - 2023).csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            writer = csv.writer(file)
            writer.writerow(["", *[field.heading for field in fields], "Unnamed: 0"])
            for row in tables.get(layout.raw_table, ()):
                writer.writerow(
                    [row["row_idx"], *[row[field.raw] for field in fields], 0]
                )
    return str(export_dir)


def read_tables(data_dir: str) -> Tables:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def with_corrupted_rows(tables: Tables) -> Tables:
    """Return the tables in random row order, with corrupted copies of about one in six rows.

    Each copy gets an ID that sorts either before or after its original.
    """
    rng, result = random.Random(7), dict(tables)
    for name in (
        "raw_box_scores",
        "raw_season_stats",
        "raw_salaries",
        "raw_payroll",
        "box_score_fixes",
    ):
        id_column = SCHEMAS[name].names[0]
        string_columns = [
            field.name for field in SCHEMAS[name] if field.type == pa.string()
        ]
        sampled_rows = {
            row[id_column]: row
            for row in rng.sample(tables[name], len(tables[name]) // 6)
        }
        corrupted_rows = [
            row
            | {
                column: rng.choice(EDGE_CASE_VALUES)
                for column in rng.sample(string_columns, rng.randrange(4))
            }
            | {id_column: row[id_column] + rng.choice((-1, 1)) * 10**9}
            for row in sampled_rows.values()
        ]
        result[name] = rng.sample(
            tables[name] + corrupted_rows, len(tables[name]) + len(corrupted_rows)
        )
    return result


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats within ``tolerance``."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 4) for value in row if isinstance(value, float)
        ]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=tolerance, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the columns and rows DuckDB returns for ``sql`` over the raw tables."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = conn.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(result_df.collect(), cursor.fetchall())


def assert_matches_named_query(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    assert_matches_sql(result_df, build_job_statement(job_name), data_dir)


def list_parquet_files(table_dir: Path | str) -> set[str]:
    """Return the paths of a table's Parquet files, relative to ``table_dir``."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("*.parquet")
    }


def count_parquet_rows(table_dir: Path, file_names: Iterable[str]) -> int:
    return sum(pq.read_metadata(table_dir / name).num_rows for name in file_names)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
