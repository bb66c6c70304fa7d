"""Tests that every job with a DuckDB reference query returns exactly the same rows as the query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import Tables
from shelfcast.cli import JOBS
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def _load_statement(name):
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


STATEMENTS = {name: sql for name in JOBS if (sql := _load_statement(name))}


@pytest.fixture(scope="module")
def results_on_odd_rows(spark, awkward_chain, request):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    tables = Tables(spark, awkward_chain)
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_on_odd_rows"
    ]

    def run_job(name):
        return JOBS[name](spark, tables).toArrow()

    with ThreadPoolExecutor(4) as pool:
        job_names = [item.callspec.params["name"] for item in selected_tests]
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def test_reference_queries_are_discovered():
    assert len(STATEMENTS) >= 61


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_odd_rows(results_on_odd_rows, awkward_chain, name):
    assert_same_rows(
        results_on_odd_rows[name].result(), run_sql(awkward_chain, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", ["feature_panel"])
def test_matches_sql_with_many_partitions(spark, sample_chain, many_tasks, name):
    assert_matches_sql(JOBS[name](spark, sample_chain), sample_chain, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "city_weather_scan",
        "expanding_week_folds",
        "panel_null_profile",
        "persistence_confusion",
        "roc_points",
        "stream_current_features",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    source = made_up.write_tables(tmp_path)
    assert_matches_sql(JOBS[name](spark, source), source, STATEMENTS[name])
