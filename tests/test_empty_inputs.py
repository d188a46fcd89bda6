"""Verify that every job succeeds on empty input tables."""

import pytest

from jobtally.cli import JOBS
from tests.building import write_tables
from tests.running import run_jobs


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs(spark, write_tables(tmp_path_factory.mktemp("empty")), JOBS)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {"annual_estimates_run", "forecast_pull_publish"})
)
def test_empty_input_produces_empty_output(results, name):
    assert results[name].result().num_rows == 0


def test_annual_run_reports_empty_stages(results):
    summary = results["annual_estimates_run"].result().drop_columns("stage").to_pylist()
    assert summary == [{"row_count": 0, "first_year": None, "last_year": None}] * 8


def test_empty_forecast_pull_publishes_release(results):
    assert results["forecast_pull_publish"].result()["row_count"].to_pylist() == [0]
