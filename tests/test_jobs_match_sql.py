"""Verify that each job with a reference SQL statement matches that statement's output in DuckDB."""

import pytest

from jobtally.cli import JOBS
from jobtally.functions.codes import CELL_KEY
from jobtally.operators.disclosure import RELEASE_KEY
from jobtally.plans import sql
from tests.comparing import assert_same_rows, run_sql
from tests.running import run_jobs

PRIOR_YEAR_FILTERS = {
    "payroll_quarters": "year <= 2023 AND received_at < TIMESTAMP '2024-07-01'",
    "proprietor_survey": "vintage <= 2022",
}


@pytest.fixture(scope="module")
def results(spark, tables):
    comparison_jobs = [
        "release_comparison",
        "published_release_changes",
        "current_area_cells",
    ]
    return run_jobs(spark, tables, [*comparison_jobs, *sql.names()])


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(results, tables, name):
    assert_same_rows(results[name].result(), run_sql(sql.build_statement(name), tables))


def test_every_sql_statement_has_registered_job():
    assert set(sql.names()) <= set(JOBS)


def test_release_comparison_matches_diff_of_prior_and_current_estimates(
    results, tables
):
    def compute_estimates(**filters):
        rows = run_sql(
            sql.build_statement("total_jobs_estimate"), tables, **filters
        ).to_pylist()
        return {tuple(row[name] for name in CELL_KEY): row["jobs"] for row in rows}

    current = compute_estimates()
    prior = compute_estimates(**PRIOR_YEAR_FILTERS)
    statuses = dict.fromkeys(current.keys() - prior, "added") | dict.fromkeys(
        prior.keys() - current, "removed"
    )
    statuses |= {
        key: "changed"
        for key in current.keys() & prior
        if abs(current[key] - prior[key]) > 1e-6
    }
    expected = [
        dict(
            zip(CELL_KEY, key),
            status=status,
            prior_jobs=prior.get(key),
            current_jobs=current.get(key),
        )
        for key, status in statuses.items()
    ]
    assert_same_rows(results["release_comparison"].result(), expected)


def test_applying_changes_to_prior_release_yields_current_release(results, tables):
    def index_by_release_key(table):
        return {
            tuple(row[name] for name in RELEASE_KEY): row for row in table.to_pylist()
        }

    def build_release(**filters):
        rows = index_by_release_key(
            run_sql(sql.build_statement("publish_jobs_release"), tables, **filters)
        )
        return {key: row["jobs"] for key, row in rows.items()}

    patched = build_release(**PRIOR_YEAR_FILTERS)
    for key, change in index_by_release_key(
        results["published_release_changes"].result()
    ).items():
        assert (key not in patched) == (change["status"] == "added")
        assert patched.pop(key, None) == pytest.approx(change["prior_jobs"])
        if change["status"] != "removed":
            patched[key] = change["current_jobs"]
    assert patched == pytest.approx(build_release(), abs=1e-6)


def test_current_area_cells_use_latest_filings(results, tables):
    latest_filing_filter = """quarter BETWEEN 1 AND 4 QUALIFY 1 = row_number() OVER (
        PARTITION BY state_fips, concat(ui_acct_num, run), year, quarter ORDER BY received_at DESC, report_id DESC)"""
    statement = sql.build_statement("payroll_area_cells")
    rows = run_sql(statement, tables, payroll_quarters=latest_filing_filter).to_pylist()
    current = {tuple(row[name] for name in CELL_KEY): row for row in rows}
    defaults = {
        "employment": None,
        "wages": None,
        "largest_firm": None,
        "total_firms": 0,
    }
    expected = [
        row
        | {"additive_employment": row["employment"], "additive_wages": row["wages"]}
        | current.get(tuple(row[name] for name in CELL_KEY), defaults)
        for row in run_sql(statement, tables).to_pylist()
    ]
    assert_same_rows(results["current_area_cells"].result(), expected)
