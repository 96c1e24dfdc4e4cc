"""Tests for jobs that use a namespace or processed directory populated by earlier runs."""

from __future__ import annotations

import pytest

from hoopledger.models.salary import REQUIRED_FEATURES
from hoopledger.plans import (
    maintenance,
    pay,
    warehouse,
    warehouse_models,
    warehouse_updates,
)
from hoopledger.plans.cleaning import store_cleaned
from hoopledger.sources import catalog
from hoopledger.sources.layouts import LAYOUTS
from hoopledger.sources.parquet import read_table, table_path, write_table
from hoopledger.workspace import Workspace
from tests.support import (
    to_export_format,
    assert_same_rows,
    list_parquet_files,
    make_game,
    make_payroll,
    collect_rows,
    salary,
    write_tables,
)


def build_processed_dir(spark, data_dir, output_dir):
    workspace = Workspace(spark, str(output_dir))
    for layout in LAYOUTS:
        store_cleaned(workspace, data_dir, layout)
    return workspace.root


@pytest.fixture(scope="module")
def processed_dir(spark, odd_dir, tmp_path_factory):
    return build_processed_dir(spark, odd_dir, tmp_path_factory.mktemp("processed"))


def test_load_creates_managed_tables_over_directories_from_earlier_session(
    spark, processed_dir, tmp_path
):
    # For the second namespace, the first one's directories simulate leftovers from a previous session's catalog.
    for namespace in ("earlier_session", "later_session"):
        catalog.create_namespace(spark, namespace, "A test", str(tmp_path))
        warehouse.load_through_staging(spark, processed_dir, namespace)
    for layout in LAYOUTS:
        table = f"later_session.{layout.dataset}"
        assert spark.catalog.getTable(table).tableType == "MANAGED"
        assert_same_rows(
            collect_rows(spark.table(table)),
            collect_rows(spark.read.parquet(f"{processed_dir}/{layout.dataset}")),
        )


def test_model_steps_run_individually_or_together_on_loaded_namespace(
    spark, processed_dir
):
    warehouse.load_directly(spark, processed_dir, "modelled")
    stints = warehouse_models.model_warehouse(spark, "modelled").toPandas()
    assert (
        len(stints)
        == spark.table("modelled.v_ml_salary_training")
        .dropna(subset=REQUIRED_FEATURES)
        .count()
    )
    assert (
        stints.salary - stints.boosted_salary - stints.overpay_amount
    ).abs().max() <= 0.5
    recent_stints = stints.query("season >= 2015")
    for rank_column, select_top_n in (
        ("overpaid_place", recent_stints.nlargest),
        ("value_place", recent_stints.nsmallest),
    ):
        ranked = stints.dropna(subset=rank_column).sort_values(rank_column)
        assert list(ranked[rank_column]) == list(range(1, 21))
        assert list(ranked.overpay_amount) == list(
            select_top_n(20, "overpay_amount").overpay_amount
        )
    rankings = collect_rows(warehouse_models.rank_warehouse_players(spark, "modelled"))

    assert warehouse_models.train_warehouse_models(spark, "modelled").count() == 12
    assert not spark.catalog.tableExists("modelled.salary_predictions")
    assert warehouse_models.evaluate_warehouse_models(spark, "modelled").count() == 2
    warehouse_models.predict_warehouse_salaries(spark, "modelled")
    assert_same_rows(
        collect_rows(warehouse_models.rank_warehouse_players(spark, "modelled")),
        rankings,
    )


def test_out_of_order_and_replayed_batches_match_single_merge(
    spark, odd_tables, odd_dir, tmp_path
):
    def merge_batch(offset):
        tables = {name: rows[offset::3] for name, rows in odd_tables.items()}
        return warehouse_updates.update_warehouse(
            spark, write_tables(tmp_path / str(offset), tables), "current"
        )

    catalog.create_namespace(spark, "current", "A test", str(tmp_path / "warehouse"))
    assert warehouse_updates.update_warehouse(spark, str(tmp_path), "current").isEmpty()
    totals_df = [merge_batch(offset) for offset in (2, 0, 1)][-1]
    files_before = list_parquet_files(tmp_path / "warehouse")
    assert_same_rows(collect_rows(merge_batch(0)), collect_rows(totals_df))
    assert list_parquet_files(tmp_path / "warehouse") == files_before

    lines_df = maintenance.merge_box_score_fixes(spark, odd_dir).drop("fix_id")
    salaries_df = maintenance.upsert_salary_files(spark, odd_dir).drop(
        "outcome", "source_file"
    )
    assert_same_rows(
        collect_rows(spark.table("current.player_box_scores")), collect_rows(lines_df)
    )
    assert_same_rows(
        collect_rows(spark.table("current.player_salaries")), collect_rows(salaries_df)
    )


def test_spending_reports_run_on_processed_dir(spark, tmp_path):
    payroll_rows = [
        make_payroll("Ants", 900),
        make_payroll("Ants", 200, 300),
        make_payroll("Aces", 200, 300),
        make_payroll("Cats", 5),
    ]
    tables = {
        "raw_box_scores": [
            *make_game("1", "A", "B", 2, 1),
            *make_game("2", "B", "A", 1, 2),
        ],
        "raw_salaries": [salary("A", 50), salary("B", 7)],
        "raw_payroll": [
            *payroll_rows,
            make_payroll("Odd", 1),
            make_payroll("Odd", 2),
            make_payroll(None, 3),
            make_payroll("Ants", 4, 4, None),
        ],
        "team_directory": [
            {"team_name": name, "team": name[0]} for name in ("Ants", "Aces", "Cats")
        ],
    }
    data_dir = write_tables(tmp_path / "data", to_export_format(tables))
    processed_path = build_processed_dir(spark, data_dir, tmp_path / "processed")
    assert_same_rows(
        collect_rows(
            pay.publish_spending(
                spark,
                processed_path,
                table_path(data_dir, "team_directory"),
                str(tmp_path / "out"),
            )
        ),
        [
            (2019, "A", "Aces", "matched", 3, 200, 300, 2, 1.0, 100.0, 1, 50.0, 0.25),
            (
                2019,
                "B",
                None,
                "no_payroll",
                0,
                None,
                None,
                0,
                0.0,
                None,
                None,
                7.0,
                None,
            ),
            (2019, "C", "Cats", "no_games", 1, 5, *[None] * 7),
            (2019, None, "Odd", "unmapped", 2, 2, *[None] * 7),
            (2019, None, None, "unmapped", 1, 3, *[None] * 7),
        ],
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/payroll_wins_correlation")
    ) == [(2019, 1, None, None, None)]

    write_table(
        read_table(spark, data_dir, "team_directory"), processed_path, "team_directory"
    )
    assert collect_rows(
        pay.team_spending_efficiency(spark, processed_path).select(
            "team", "cost_per_win"
        )
    ) == [("A", 100.0)]
    assert pay.payroll_vs_salaries(spark, processed_path).count() == 3
