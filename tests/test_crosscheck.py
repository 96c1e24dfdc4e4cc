"""Cross-check jobs against their DuckDB reference SQL, where available, and run every job on empty tables."""

from __future__ import annotations

import inspect

import pytest

from hoopledger.cli import discover_jobs
from hoopledger.crosscheck import has_statement
from tests.support import assert_matches_named_query

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if list(inspect.signature(job).parameters)[1] == "data_dir"
}

# These reports emit one row per item (table, view, column or model) even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "load_warehouse_tables": 4,
    "publish_analytics_views": 5,
    "infer_column_types": 65,
    "compare_salary_models": 2,
    "dashboard_extracts": 13,
}


@pytest.mark.parametrize("name", list(filter(has_statement, JOBS)))
def test_job_matches_reference_sql(spark, odd_dir, name):
    assert_matches_named_query(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
