"""Incremental warehouse updates that merge each delivery without a full refresh."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning, corrections, views
from hoopledger.operators.joins import union_all
from hoopledger.plans import inputs
from hoopledger.plans.maintenance import LINES_TABLE, SALARIES_TABLE, merge_fixes
from hoopledger.scratch import write_scratch_table
from hoopledger.session import run_concurrently
from hoopledger.sources import catalog, files
from hoopledger.sources.layouts import BOX_SCORES, SALARIES, Layout
from hoopledger.sources.parquet import read_table, table_path
from hoopledger.sources.salary_files import parse_salary_lines
from hoopledger.workspace import NAMESPACE_DESCRIPTION, Workspace

# Standard views that depend only on the two incrementally updated tables.
_VIEWS = (
    "v_player_season_averages",
    "v_player_careers",
    "v_league_trends",
    "v_player_stats_with_salary",
)


@dataclass(frozen=True)
class Delivery:
    """The input batch for one incremental update. Each dataset is optional."""

    raw_box_scores: DataFrame | None = None
    box_score_fixes: DataFrame | None = None
    raw_salaries: DataFrame | None = None
    salary_files: DataFrame | None = None

    def merge_into(self, spark: SparkSession, namespace: str) -> DataFrame:
        """Upsert into ``player_box_scores`` and ``player_salaries``, refresh their views, and return season totals.

        Only changed rows are written. Each stored row retains its provenance, so the result is the same regardless of
        how deliveries are batched, ordered or replayed. The namespace must not also be the target of a full refresh.
        """
        catalog.create_namespace(spark, namespace, NAMESPACE_DESCRIPTION)
        workspace = Workspace(spark, spark.catalog.getDatabase(namespace).locationUri)
        run_concurrently(
            spark,
            lambda merge: merge(workspace, namespace, self),
            (_merge_lines, _merge_salaries),
        )
        view_definitions = views.get_view_definitions(namespace)
        for name in _VIEWS:
            catalog.replace_view(spark, f"{namespace}.{name}", view_definitions[name])
        return write_scratch_table(_compute_season_totals(spark, namespace))


def update_warehouse(spark: SparkSession, update_dir: str, namespace: str) -> DataFrame:
    """Merge one delivery of box scores, corrections and salaries into the namespace, and return season totals."""
    available_tables = [
        field.name
        for field in fields(Delivery)
        if files.exists(spark, table_path(update_dir, field.name))
    ]
    return Delivery(
        **{name: read_table(spark, update_dir, name) for name in available_tables}
    ).merge_into(spark, namespace)


def _raw_or_empty(
    raw_df: DataFrame | None, workspace: Workspace, layout: Layout
) -> DataFrame:
    return (
        inputs.create_empty_raw_table(workspace.spark, layout)
        if raw_df is None
        else raw_df
    )


def _merge_lines(workspace: Workspace, namespace: str, delivery: Delivery) -> None:
    source_df = corrections.prepare_lines(
        _raw_or_empty(delivery.raw_box_scores, workspace, BOX_SCORES)
    )
    target_table = workspace.table(LINES_TABLE, source_df, BOX_SCORES.key)
    corrections_df = delivery.box_score_fixes
    if not target_table.exists():
        # The initial load has no existing rows to compare against.
        target_table.load(source_df)
        if corrections_df is not None:
            merge_fixes(target_table, corrections_df)
    else:
        prepared_corrections = (
            []
            if corrections_df is None
            else [corrections.prepare_corrections(corrections_df)]
        )
        # A row is only replaced by one with higher precedence, so superseded versions never block a valid update.
        target_table.apply(
            corrections.compute_line_upsert(
                target_table.read(with_former=True),
                source_df,
                *prepared_corrections,
                entering_only=True,
            )
        )
    columns = corrections.get_active_lines(source_df).drop("fix_id").columns
    target_table.publish(f"{namespace}.{BOX_SCORES.dataset}", columns, "NOT removed")


def _merge_salaries(workspace: Workspace, namespace: str, delivery: Delivery) -> None:
    cleaned_df = cleaning.clean_with_row_index(
        _raw_or_empty(delivery.raw_salaries, workspace, SALARIES), SALARIES
    )
    source_dfs = [corrections.prepare_salaries(cleaned_df)]
    if delivery.salary_files is not None:
        source_dfs.append(
            corrections.prepare_delivered_salaries(
                write_scratch_table(parse_salary_lines(delivery.salary_files))
            )
        )
    target_table = workspace.table(SALARIES_TABLE, source_dfs[0], SALARIES.key)
    target_table.apply(
        corrections.compute_salary_upsert(
            target_table.read(with_former=True), *source_dfs, entering_only=True
        )
    )
    target_table.compact_if_due()
    target_table.publish(
        f"{namespace}.{SALARIES.dataset}", [field.name for field in SALARIES.fields]
    )


def _compute_season_totals(spark: SparkSession, namespace: str) -> DataFrame:
    exprs_by_table = {
        BOX_SCORES.dataset: {"box_lines": "1", "total_points": "points"},
        SALARIES.dataset: {"salaries": "1", "salary_total": "salary"},
        "v_player_stats_with_salary": {"paid_stints": "1"},
    }
    measures = [name for exprs in exprs_by_table.values() for name in exprs]
    measures_df = union_all(
        spark.table(f"{namespace}.{table_name}").selectExpr(
            "season", *[f"{exprs.get(name, 0)} AS {name}" for name in measures]
        )
        for table_name, exprs in exprs_by_table.items()
    )
    return (
        measures_df.groupBy("season")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .fillna(0, measures)
    )
