"""End-to-end tests from CSV files to datasets, tables and views."""

from __future__ import annotations

import csv
import os
from datetime import datetime
from pathlib import Path

import pytest

from hoopledger import cli
from hoopledger.analytics import cleaning
from hoopledger.plans import maintenance, players, warehouse
from hoopledger.plans.cleaning import (
    import_exports,
    import_salary_files,
    transform_exports,
)
from hoopledger.sources import catalog
from hoopledger.sources.csv_exports import resolve_reader_options, read_csv, read_export
from hoopledger.sources.layouts import (
    BOX_SCORES,
    LAYOUTS,
    PAYROLL,
    SALARIES,
    SEASON_STATS,
)
from hoopledger.sources.salary_files import parse_salary_lines
from tests.support import (
    assert_matches_named_query,
    assert_same_rows,
    make_raw_df,
    collect_rows,
    settings,
    write_exports,
)

CLEANING_STATEMENTS = {
    BOX_SCORES.dataset: "clean_box_scores",
    SEASON_STATS.dataset: "clean_season_stats",
    SALARIES.dataset: "clean_salaries",
    PAYROLL.dataset: "clean_payroll",
}
VIEW_STATEMENTS = {
    "v_player_season_averages": "player_season_averages",
    "v_player_careers": "player_careers",
    "v_league_trends": "league_trends",
    "v_player_stats_with_salary": "player_stats_with_salary",
    "v_ml_salary_training": "salary_training_set",
}
SALARY_HEADER = "playerName,seasonStartYear,salary,inflationAdjSalary"


@pytest.fixture(scope="module")
def raw_dir(odd_tables, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("raw"), odd_tables)


@pytest.fixture(scope="module")
def processed_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("processed"))


@pytest.fixture(scope="module")
def accounts(spark, raw_dir, processed_dir):
    return {
        row.dataset: row
        for row in transform_exports(spark, raw_dir, processed_dir).collect()
    }


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.dataset)
def test_values_round_trip_through_csv_and_row_counts_reconcile(
    spark, accounts, processed_dir, odd_tables, odd_dir, layout
):
    processed_df = spark.read.parquet(f"{processed_dir}/{layout.dataset}")
    assert_matches_named_query(
        processed_df, CLEANING_STATEMENTS[layout.dataset], odd_dir
    )
    _, raw_count, *outcome_counts = accounts[layout.dataset]
    assert raw_count == len(odd_tables[layout.raw_table]) == sum(outcome_counts)


@pytest.mark.usefixtures("accounts")
def test_cli_runs_report_on_processed_dir(spark, processed_dir, odd_dir, tmp_path):
    cli.main(
        [
            "league_trends",
            "--data-dir",
            processed_dir,
            "--save",
            str(tmp_path / "trends"),
        ]
    )
    assert_matches_named_query(
        spark.read.parquet(str(tmp_path / "trends")), "league_trends", odd_dir
    )


def test_cli_reports_missing_required_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh", "--raw-dir", "raw", "--namespace", "league"])
    assert "required: --processed-dir" in capsys.readouterr().err


def test_imported_exports_are_readable_as_raw_tables(spark, raw_dir, odd_dir, tmp_path):
    import_exports(spark, raw_dir, str(tmp_path))
    assert_matches_named_query(
        players.player_careers(spark, str(tmp_path)), "player_careers", odd_dir
    )


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    raw_dir = write_exports(tmp_path / "raw", {})
    next(Path(raw_dir).glob("*Payroll*")).write_text(
        "team,seasonStartYear,payroll\nAlphas,2019,$5\n"
    )
    with pytest.raises(ValueError, match="inflationAdjPayroll"):
        transform_exports(spark, raw_dir, str(tmp_path / "processed"))
    assert not (tmp_path / "processed").exists()


def test_reader_options_can_be_set_per_dataset(spark, tmp_path):
    raw_dir = write_exports(tmp_path / "raw", {})
    (salaries_path,) = Path(raw_dir).glob("*Salaries*")
    salaries_path.write_text(
        SALARY_HEADER.replace(",", ";") + '\n"Ann\nAmes";2019;$1,000;$1,200\n'
    )
    options = {
        "player_salaries.multiLine": True,
        "player_salaries.sep": ";",
        "sep": ",",
    }
    transform_exports(spark, raw_dir, str(tmp_path / "processed"), **options)
    salaries_df = spark.read.parquet(f"{tmp_path}/processed/player_salaries")
    assert collect_rows(salaries_df.select("player_name", "salary")) == [
        ("Ann\nAmes", 1000)
    ]
    assert resolve_reader_options(BOX_SCORES, options) == {"sep": ","}
    with pytest.raises(ValueError, match="names no dataset"):
        resolve_reader_options(BOX_SCORES, {"salaries.sep": ";"})


def test_empty_exports_report_zero_counts(spark, tmp_path):
    report_df = transform_exports(
        spark, write_exports(tmp_path / "raw", {}), str(tmp_path / "processed")
    )
    assert_same_rows(
        collect_rows(report_df), [(layout.dataset, 0, 0, 0, 0) for layout in LAYOUTS]
    )


def test_deduplication_uses_file_order_without_index_column(spark, tmp_path):
    export_dir = tmp_path / "Salaries [new] (2019).csv"
    export_dir.mkdir()
    for part in (1, 2):
        lines = [f"P{i % 7},2019,{part * 1000 + i},0" for i in range(200)]
        (export_dir / f"part {part}.csv").write_text("\n".join([SALARY_HEADER, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        salaries = collect_rows(
            cleaning.clean(read_export(spark, str(export_dir), SALARIES), SALARIES)
        )
    assert_same_rows(salaries, [(f"P{i}", 2019, 1000 + i, 0) for i in range(7)])


def test_export_part_files_require_matching_headers(spark, tmp_path):
    for part in range(2):
        (tmp_path / f"{part}.csv").write_text(
            f",{SALARY_HEADER}\n{part},Ann,2019,5,6\n"
        )
    expected = [(part, "Ann", "2019", "5", "6") for part in range(2)]
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path), SALARIES)), expected
    )
    (tmp_path / "2.csv").write_text(
        ",playerName,seasonStartYear,inflationAdjSalary,salary\n2,Ann,2019,6,5\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path), SALARIES).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    with open(tmp_path / "roster.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [["player_id", "full_name", "height"], [1, 'Ann "Ace", Jr.', 72.5]]
        )
    assert collect_rows(
        read_csv(spark, str(tmp_path / "roster.csv"), infer_types=True)
    ) == [(1, 'Ann "Ace", Jr.', 72.5)]


@pytest.mark.usefixtures("accounts")
def test_repeated_load_creates_managed_tables_drops_staging_and_keeps_datasets(
    spark, processed_dir, odd_dir
):
    for _ in range(2):
        counts_df = warehouse.load_through_staging(spark, processed_dir, "loaded_twice")
    assert_matches_named_query(counts_df, "load_warehouse_tables", odd_dir)
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables("loaded_twice")
    }
    assert table_types == dict.fromkeys(CLEANING_STATEMENTS, "MANAGED")
    assert all(Path(processed_dir, name, "_SUCCESS").exists() for name in table_types)


def test_refresh_recovers_from_interrupted_run_and_views_reflect_table_changes(
    spark, raw_dir, odd_dir, tmp_path
):
    catalog.create_namespace(
        spark, "repaired", "It's for a test", str(tmp_path / "tables")
    )
    catalog.replace_table(spark.range(3), "repaired", SALARIES.dataset)
    spark.range(3).write.parquet(str(tmp_path / "tables" / PAYROLL.dataset))
    spark.range(3).write.parquet(str(tmp_path / "processed" / SEASON_STATS.dataset))

    warehouse.refresh(spark, raw_dir, str(tmp_path / "processed"), "repaired")
    warehouse.publish_views(spark, "repaired")
    for relation, query_name in (CLEANING_STATEMENTS | VIEW_STATEMENTS).items():
        assert_matches_named_query(
            spark.table(f"repaired.{relation}"), query_name, odd_dir
        )

    empty_salaries_df = cleaning.clean(
        make_raw_df(spark, SALARIES.raw_table, []), SALARIES
    )
    catalog.replace_table(empty_salaries_df, "repaired", SALARIES.dataset)
    assert spark.table("repaired.v_player_stats_with_salary").isEmpty()


def test_parse_salary_lines_assigns_status_per_line(spark):
    # Synthetic files with deliberately malformed content.
    file_contents = {
        "good (1).csv": ',salary,"playerName",inflationAdjSalary,seasonStartYear\r\n'
        '0,"$1,000","Ann ""Ace"", Jr.",,2019\r\n\r\n1,$1,000,Bo,5,2019\r\n2,"$5,Cy,5,2019\n3,x,"",7,2019',
        "twice.csv": f"{SALARY_HEADER},salary\nAnn,2019,1,1,1",
        "bare.csv": SALARY_HEADER,
        "lost.csv": None,
    }
    files = [
        {"file_name": name, "csv_text": text} for name, text in file_contents.items()
    ]
    null_fields = (None,) * 4
    assert_same_rows(
        collect_rows(
            parse_salary_lines(make_raw_df(spark, "salary_files", files)).drop(
                "delivered_at", "line"
            )
        ),
        [
            ("good (1).csv", 2, "ok", 'Ann "Ace", Jr.', 2019, 1000, None),
            ("good (1).csv", 4, "malformed", *null_fields),
            ("good (1).csv", 5, "malformed", *null_fields),
            ("good (1).csv", 6, "ok", None, 2019, None, 7),
            ("twice.csv", 2, "bad_header", *null_fields),
        ],
    )


def test_import_salary_files_records_file_name_and_modification_time(spark, tmp_path):
    salary_file = tmp_path / "Alphas (late).csv"
    salary_file.write_text(f"{SALARY_HEADER}\nZoë,2019,$5,$6\n", encoding="utf-8")
    os.utime(salary_file, (86_400 * 20_000,) * 2)
    data_dir = str(tmp_path / "data")
    assert collect_rows(import_salary_files(spark, str(tmp_path), data_dir)) == [
        (salary_file.name, datetime(2024, 10, 4))
    ]
    assert collect_rows(maintenance.read_salary_files(spark, data_dir)) == [
        (salary_file.name, 2, "ok", "Zoë", 2019, 5, 6)
    ]
