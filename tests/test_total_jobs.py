"""Tests for payroll growth, the proprietor nowcast and total jobs, using hand-built cells."""

import pytest

from jobtally.operators import proprietors, totals
from jobtally.plans import stages
from jobtally.plans.estimates import release_comparison, total_jobs_estimate
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import StoredTable
from tests.building import (
    make_bridge_rows,
    make_df,
    make_industry,
    make_report,
    values,
    write_tables,
)

CELL_KEY_SCHEMA = "year int, lvl int, area_type string, area_id string, naics string"


def key(year: int, naics: str) -> tuple:
    return year, 0 if naics == "10" else len(naics), "county", "0001001", naics


def make_payroll_cells_df(spark, *rows):
    measure_schema = (
        "employment bigint, wages bigint, largest_firm bigint, total_firms bigint"
    )
    return make_df(
        spark,
        f"{CELL_KEY_SCHEMA}, {measure_schema}",
        [(*key(year, naics), jobs, 500, 1, 2) for year, naics, jobs in rows],
    )


def proprietor_cells(spark, *rows):
    measure_schema = "prop bigint, inc bigint, f_prop bigint, f_inc bigint"
    return make_df(
        spark,
        f"{CELL_KEY_SCHEMA}, {measure_schema}",
        [(*key(year, naics), *measures, 1, 0) for year, naics, *measures in rows],
    )


def test_growth_is_zero_without_valid_baseline(spark):
    jobs_by_year = {2015: 100, 2016: 110, 2018: 0, 2019: 5, 2020: None, 2021: 7}
    growth_df = proprietors.compute_payroll_growth(
        make_payroll_cells_df(
            spark, *[(year, "11", n) for year, n in jobs_by_year.items()]
        )
    )
    assert [
        change for _, change in values(growth_df, "year", "ws_change")
    ] == pytest.approx([0, 0.1, -1, 0, 0, 0])


def test_nowcast_applies_payroll_growth_and_recomputes_total(spark):
    payroll_df = make_payroll_cells_df(
        spark, (2020, "11", 1), (2022, "11", 80), (2024, "11", 100), (2025, "11", 9)
    )
    base_year_rows = [
        (2023, "10", 999, 999),
        (2023, "11", 200, 8),
        (2023, "21", 50, None),
        (2023, "111", 7, 7),
    ]
    nowcast_df = proprietors.nowcast(
        proprietor_cells(spark, (2022, "23", 5, 5), *base_year_rows), payroll_df, 2023
    )
    assert values(
        nowcast_df.filter("year = 2024"), "naics", "prop", "inc", "f_prop"
    ) == [
        ("10", 300, 10, None),
        ("11", 250, 10, 1),
        ("111", 7, 7, 1),
        ("21", 50, None, 1),
    ]


def test_nowcast_preserves_existing_source_total(spark):
    proprietor_df = proprietor_cells(spark, (2023, "11", 200, 8), (2024, "10", 7, 7))
    nowcast_df = proprietors.nowcast(
        proprietor_df,
        make_payroll_cells_df(spark),
        proprietors.get_last_detailed_year(proprietor_df),
    )
    assert values(nowcast_df.filter("lvl = 0"), "year", "prop") == [(2024, 7)]


def test_proprietors_count_only_with_receipts_and_in_payroll_years(spark):
    proprietor_df = proprietor_cells(
        spark,
        (2020, "21", 4, 9),
        (2020, "23", 4, None),
        (2019, "11", 4, 9),
        (2020, "11", 3, 2),
    )
    payroll_df = make_payroll_cells_df(spark, (2020, "11", None), (2020, "1111", 6))
    jobs_df = totals.total_jobs(payroll_df, proprietor_df, 2020, receipts_scale=1000)
    assert values(jobs_df, "year", "naics", "ws", "jobs", "firms", "inc", "f_prop") == [
        (2020, "11", 0, 3, 5, 2500, 1),
        (2020, "1111", 6, 6, 2, 500, None),
        (2020, "21", 0, 4, 4, 9000, 1),
    ]


def test_year_with_only_null_ownership_counts_as_payroll_year(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=[make_report(own_code=None)],
        proprietor_survey=[(2020, "0001", "001", "111", 4, None, 9, None)],
        industry_tree=[make_industry("111110")],
        area_bridge=make_bridge_rows("001")[:1],
    )
    assert values(
        stages.total_jobs(Inputs(spark, data_dir), [3]), "year", "naics", "jobs"
    ) == [(2020, "111", 4)]


def test_industry_code_at_two_levels_is_reported_as_ambiguous(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=[make_report()],
        industry_tree=[make_industry("111110", naics1_code="111")],
        area_bridge=make_bridge_rows("001")[:1],
    )
    assert total_jobs_estimate(spark, data_dir, data_dir).count() == 7
    assert values(StoredTable(spark, f"{data_dir}/ambiguous_cells").read()) == [
        (2020, "0001001", "111", 2)
    ]
    assert "ambiguous_cells: 1 found" in caplog.text


def test_release_comparison_diffs_estimate_against_prior_csv(spark, tmp_path):
    tables = {
        "industry_tree": [make_industry("111110")],
        "area_bridge": make_bridge_rows("001")[:1],
    }
    data_dir = write_tables(
        tmp_path, payroll_quarters=[make_report(8, own_code="0")], **tables
    )
    prior_csv_path = tmp_path / "last_year.csv"
    prior_csv_path.write_text(
        "year,lvl,area_type,area_id,naics,jobs\n2020,0,county,0001001,10,3\n2019,0,NA,NA,10,1\n"
    )
    changes_df = release_comparison(spark, data_dir, prior_csv=str(prior_csv_path))
    assert values(changes_df, "year", "area_id", "status") == [
        (2019, None, "removed"),
        (2020, "0001001", "changed"),
    ]
