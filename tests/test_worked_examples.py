"""End-to-end job tests on a small synthetic economy, with all expected values calculated by hand.

Each report covers one quarter, so it contributes a fourth of its jobs to the annual average, and has wages of 1,000.
Annual jobs by employer in 2020:

    county 001   industry 111: A 12   industry 112: D1-D4 5 each   industry 211: C1-C5 10 each
    county 003   industry 111: B 30

In 2019 the only employers are A with 10 jobs and B with 20. From 2019 to 2020, sector 11 grows from 10 to 13
proprietors in county 001 and from 30 to 36 in county 003. County 001 has 15 proprietors in total in 2020.
The two counties form region 801.
"""

import math
from datetime import date, datetime

import pytest

from jobtally.plans import analysis, estimates, farm, models, quality
from jobtally.sources.csv_files import read_export
from jobtally.storage.tables import StoredTable
from tests.building import (
    make_bridge_rows,
    make_industry,
    make_report,
    values,
    write_tables,
)
from tests.running import run_jobs

FIRST = "0001001"
SECOND = "0001003"
REGION = "0001801"
STATE = "0001000"
PRODUCERS = "PRODUCERS, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS"
CROSSWALKS = {
    "industry_tree": [
        make_industry(code, year)
        for code in ("111110", "112110", "211110")
        for year in range(2016, 2021)
    ],
    "area_bridge": make_bridge_rows("001") + make_bridge_rows("003"),
}


def make_account_report(account, jobs, **overrides):
    return make_report(jobs, **{"ui_acct_num": account, "ein": account} | overrides)


def make_proprietor_row(year, county, code, count, receipts=5):
    return year, "0001", county, code, count, None, receipts, None


def make_public_employment_row(
    area,
    code,
    jobs,
    *,
    owner="5",
    level="74",
    withheld=False,
    establishments=1,
    year=2020,
):
    return (
        area,
        year,
        owner,
        code,
        level,
        "N" if withheld else None,
        establishments,
        jobs,
        0,
    )


def make_series_observation(
    series_id, geo, year, value, *, vintage="2025-08", provider="macro"
):
    return series_id, geo, vintage, date(year, 1, 1), value, provider, 1, None


def make_labor_series_id(area, measure_code):
    return f"LAUCN{area}000000000{measure_code}A"


def make_measure_row(dataset, county, year=2020, **measures):
    return {
        "dataset": dataset,
        "state_fips": "0001",
        "countyfips": county,
        "year": year,
        **measures,
    }


def make_farm_operator_row(
    year, county, value, short_desc=PRODUCERS, commodity="PRODUCERS"
):
    item_fields = {
        "short_desc": short_desc,
        "commodity_desc": commodity,
        "class_desc": "(ALL)",
        "domain_desc": "TOTAL",
    }
    geo_fields = {
        "agg_level_desc": "COUNTY" if county else "STATE",
        "state_fips": "0001",
        "county_code": county,
    }
    return (
        item_fields
        | geo_fields
        | {"county_name": county and "Ash, Upper", "year": year, "value": value}
    )


ECONOMY_TABLES = CROSSWALKS | {
    "payroll_quarters": [
        *(
            make_account_report("A", 40, year=2019),
            make_account_report("B", 80, year=2019, cnty="003"),
        ),
        *(make_account_report("A", 48), make_account_report("B", 120, cnty="003")),
        *(
            make_account_report(f"C{number}", 40, naics="211110")
            for number in range(1, 6)
        ),
        *(
            make_account_report(f"D{number}", 20, naics="112110")
            for number in range(1, 5)
        ),
        # These reports add no jobs, but link three accounts through shared EINs.
        *(
            make_account_report("C2", 1, ein="C1", quarter=9, naics="99"),
            make_account_report("C3", 1, ein="C2", quarter=9, cnty=None),
        ),
    ],
    "proprietor_survey": [
        *(
            make_proprietor_row(2019, "001", "11", 10),
            make_proprietor_row(2020, "001", "11", 13),
            make_proprietor_row(2020, "001", "00", 15),
        ),
        *(
            make_proprietor_row(2019, "003", "11", 30),
            make_proprietor_row(2020, "003", "11", 36),
        ),
    ],
    "public_annual": [
        *(
            make_public_employment_row(FIRST, "11", 33),
            make_public_employment_row(FIRST, "21", 40),
            make_public_employment_row(SECOND, "11", 0, withheld=True),
        ),
        *(
            make_public_employment_row(SECOND, "21", 7),
            make_public_employment_row(SECOND, "10", 20, owner="0", level="70"),
        ),
    ],
    "series_catalog": [{"series_id": "MXPRICE", "list_name": "macro", "var": "prices"}],
    "series_points": [
        *(
            make_series_observation("MXPRICE", STATE, 2017, 100),
            make_series_observation("MXPRICE", STATE, 2020, 125),
        ),
        *(
            make_series_observation(make_labor_series_id(FIRST, 5), FIRST, 2020, 72),
            make_series_observation(
                make_labor_series_id(FIRST, 5), FIRST, 2019, 60, vintage="2024-01"
            ),
        ),
        *(
            make_series_observation(make_labor_series_id(FIRST, 4), FIRST, 2020, 8),
            make_series_observation(make_labor_series_id(SECOND, 4), SECOND, 2020, 22),
        ),
        make_series_observation(make_labor_series_id(SECOND, 5), SECOND, 2020, 18),
        *(
            make_series_observation("PRF3", "us", year, rate)
            for year, rate in ((2024, 0.5), (2025, 0.55), (2026, 0.9))
        ),
        *(
            make_series_observation(
                "F", "us", 2030, v, vintage=f"2024-{m:02d}", provider="forecast"
            )
            for m, v in ((1, 5), (3, None))
        ),
    ],
    "county_measures": [
        *(
            make_measure_row("commute", 1, net_commute=7),
            make_measure_row("commute", 3, net_commute=-10),
            make_measure_row("commute", 1, 2019),
        ),
        *(
            make_measure_row("multiple_jobs", 1, all_jobs=125, primary_jobs=100),
            make_measure_row("multiple_jobs", 3, all_jobs=25),
        ),
        make_measure_row(
            "labor_force",
            1,
            2024,
            age_group_id=3,
            sex="F",
            laborforce=60,
            cni_pop_16pl=100,
        ),
        make_measure_row("profile", 1, 2024, births=5),
        *(
            make_measure_row(
                "component", 1, year, datatype="Projection", births=6, deaths=4
            )
            for year in (2024, 2025)
        ),
        make_measure_row("component", 1, 2026, datatype="Estimate", births=7),
        make_measure_row(
            "household",
            1,
            2025,
            age_group_id=0,
            household_type_id=0,
            total_households=30,
        ),
        make_measure_row(
            "household",
            1,
            2025,
            age_group_id=1,
            household_type_id=0,
            total_households=99,
        ),
    ],
    "farm_census": [make_farm_operator_row(2022, "001", " 1,234")],
}

# EXPECTED_RESULTS maps each job name to (row filters, columns to compare, expected rows).
IN_2020 = {"year": 2020}
COUNTIES = {"year": 2020, "area_type": "county"}
EXPECTED_RESULTS = {
    # Only the county 003 total has few firms and differs from the public value.
    "suppressed_totals": (
        {},
        "scope area_id lvl total_jobs",
        [("all", None, 0, 30), ("area", SECOND, 0, 30)],
    ),
    # A is the only employer in 111, and 112 is the only other cell in that sector.
    "subsector_suppression": (
        IN_2020 | {"area_id": FIRST},
        "naics initial_suppression additional_suppression final_jobs",
        [
            ("111", True, False, None),
            ("112", False, True, None),
            ("211", False, False, 50),
        ],
    ),
    # A five-firm threshold also suppresses sector 21 (50 jobs), and sector 11 (32 + 13) as its complementary cell.
    "suppression_threshold_sweep": (
        COUNTIES | {"share_pct": 80},
        "max_firms cells initial_cells additional_cells hidden_jobs",
        [(2, 5, 1, 0, 30), (3, 5, 1, 0, 30), (5, 5, 2, 1, 125)],
    ),
    "group_disclosure_risk": (
        {"area_id": FIRST, "sector_code": "21"},
        "employers establishments job_months top_job_months at_risk",
        [(3, 5, 600, 360, True)],
    ),
    "largest_establishments": (
        IN_2020 | {"area_id": STATE, "sector_code": "11"},
        "size_rank seasid avg_emp_annual",
        [(1, "B0", 30), (2, "A0", 12), (3, "D10", 5)],
    ),
    # Payroll employment grew by 220% and 50%, which predicts 32 and 45 proprietors.
    "nowcast_backtest": (
        COUNTIES,
        "pairs actual predicted nowcast_error carry_error",
        [(2, 49, 77, 19 + 9, 3 + 6)],
    ),
    # The regression line passes through (2.2, 0.3) and (0.5, 0.2).
    "proprietor_growth_model": (
        {},
        "naics examples intercept slope",
        [("11", 2, 0.2 - 0.5 / 17, 1 / 17)],
    ),
    "region_jobs_rollup": (
        IN_2020 | {"naics": "11"},
        "ws prop jobs firms largest_firm",
        [(62, 49, 111, 55, 30)],
    ),
    "level_reconciliation": (
        IN_2020,
        "employment wages largest_firm total_firms",
        [(112, 11_000, 30, 11)] * 7 * 3,
    ),
    "sector_total_gaps": (
        COUNTIES,
        "area_id total_jobs ws_gap prop_gap jobs_gap",
        [(FIRST, 97, 0, 2, 2), (SECOND, 30, 0, -36, -36)],
    ),
    "crosswalk_gaps": (
        {},
        "gap code row_count wages",
        [("county", None, 1, 1_000), ("industry", "99", 1, 1_000)],
    ),
    "payroll_public_gap": (
        IN_2020 | {"naics": ("11", "21")},
        "area_id naics status",
        [
            *(
                (STATE, "11", "only_reports"),
                (STATE, "21", "only_reports"),
                (FIRST, "11", "agrees"),
            ),
            *(
                (FIRST, "21", "differs"),
                (SECOND, "11", "withheld"),
                (SECOND, "21", "only_public"),
            ),
        ],
    ),
    "public_area_cells": (
        {"area_id": REGION},
        "industry_code employment counties withheld_counties",
        [("10", 20, 1, 0), ("11", 33, 2, 1), ("21", 47, 2, 0)],
    ),
    "monthly_employment_series": (
        {"area_id": SECOND},
        "year month jobs change_12m",
        [
            (year, month, *jobs)
            for year, *jobs in ((2019, 80, None), (2020, 120, 40))
            for month in (1, 2, 3)
        ],
    ),
    "real_wage_panel": (
        {"area_id": SECOND, "lvl": 0},
        "year pay_per_job price_index real_pay_per_job",
        [(2019, 50, None, None), (2020, 1_000 / 30, 125, 800 / 30)],
    ),
    "jobs_labor_balance": (
        IN_2020,
        "area_id jobs mjhr implied_workers surveyed_workers",
        [(FIRST, 97, 1.25, 97 / 1.25 - 7, 72), (SECOND, 30, None, None, 18)],
    ),
    "participation_projection": (
        {},
        "year base_rate lfpr",
        [(2025, 0.6, 0.66), (2026, 0.6, 1)],
    ),
    "projection_splice": (
        {},
        "year projected births deaths hh",
        [(2024, False, 5, None, None), (2025, True, 6, 4, 30)],
    ),
    "commuting_export": ({}, "year lehd_commute lehd_mjhr", [(2020, -3, 1.5)]),
    "total_jobs_with_farm": (
        IN_2020 | {"area_id": (FIRST, REGION), "naics": ("10", "11")},
        "area_id naics ag_jobs jobs",
        [
            (FIRST, "10", 0, 97),
            (FIRST, "11", 1_234, 1_279),
            (REGION, "10", 0, 127),
            (REGION, "11", 0, 111),
        ],
    ),
    "series_id_parts": (
        {"series_id": (make_labor_series_id(FIRST, 5), "PRF3")},
        "row_count area_id var",
        [(2, FIRST, "empl"), (3, None, None)],
    ),
    "labor_series_catalog": (
        {"county_fips": "003"},
        "series_id var",
        [
            (f"LAUCN0001003000000000{measure_code}A", var)
            for measure_code, var in ((3, "ur"), (4, "unem"), (5, "empl"))
        ],
    ),
    "county_labor_series": (
        {"county_fips": "001"},
        "var year value",
        [("empl", 2020, 72), ("unem", 2020, 8)],
    ),
    # The county-level unemployment rates are 10% and 55%.
    "area_labor_rates": (
        {"area_id": REGION},
        "unem empl ur counties",
        [(30, 90, 25, 2)],
    ),
    "forecast_vintage_panel": ({}, "v01 v02 v03 releases", [(5, None, None, 2)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs(
        spark,
        write_tables(tmp_path_factory.mktemp("economy"), **ECONOMY_TABLES),
        EXPECTED_RESULTS,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_hand_calculated_values(results, name):
    filters, columns, expected = EXPECTED_RESULTS[name]
    rows = results[name].result().to_pylist()
    for column, allowed in filters.items():
        rows = [
            row
            for row in rows
            if row[column] in (allowed if isinstance(allowed, tuple) else [allowed])
        ]
    actual = sorted(tuple(row[column] for column in columns.split()) for row in rows)
    assert actual == [pytest.approx(row) for row in expected]


def test_detects_duplicates_amendments_and_relocation_of_one_establishment(
    spark, tmp_path
):
    original = make_report(8)
    amendment = make_report(12, received_at=datetime(2020, 9, 1))
    relocated = make_report(20, quarter=4, cnty="003")
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=[
            original,
            original,
            amendment,
            make_report(4, quarter=2),
            relocated,
        ],
    )
    assert values(
        quality.duplicate_report_keys(spark, data_dir),
        "quarter",
        "row_count",
        "filings",
    ) == [(1, 3, 2)]
    assert values(quality.amendment_overcount(spark, data_dir)) == [
        ("0001", 2020, 5, 2, 13, 4, 5_000, 2_000)
    ]
    changes_df = analysis.reclassified_establishments(spark, data_dir)
    assert values(changes_df, "quarter", "prev_cnty", "cnty", "avg_emp") == [
        (4, "001", "003", 20)
    ]


def test_raking_from_uniform_seed_gives_product_of_margins(spark, tmp_path):
    # The totals leave residuals of 30 and 70 jobs by county, and 40 and 60 by sector.
    public_rows = [
        *(
            make_public_employment_row(area, sector, 0, withheld=True)
            for area in (FIRST, SECOND)
            for sector in ("11", "21")
        ),
        *(
            make_public_employment_row(FIRST, "23", 5),
            make_public_employment_row(FIRST, "10", 35, level="71"),
            make_public_employment_row(SECOND, "10", 70, level="71"),
        ),
        *(
            make_public_employment_row(STATE, "11", 40, level="54"),
            make_public_employment_row(STATE, "21", 60, level="54"),
        ),
    ]
    raked_df = analysis.withheld_cell_raking(
        spark, write_tables(tmp_path, public_annual=public_rows)
    )
    assert [jobs for *_, jobs in values(raked_df)] == pytest.approx([12, 18, 28, 42])


def test_state_operator_counts_use_short_desc_for_each_census_year(spark, tmp_path):
    principal_desc = (
        "PRODUCERS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS"
    )
    legacy_desc = (
        "OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS"
    )
    hired_labor_fields = dict(
        sector_desc="ECONOMICS",
        group_desc="EXPENSES",
        statisticcat_desc="WORKERS",
        unit_desc="NUMBER",
    )
    census_rows = [
        *(
            make_farm_operator_row(2012, None, "10", legacy_desc, "OPERATORS"),
            make_farm_operator_row(2012, None, "99"),
        ),
        *(
            make_farm_operator_row(
                2017, None, "20", principal_desc, "PRODUCERS, PRINCIPAL"
            ),
            make_farm_operator_row(2017, "001", "99"),
        ),
        *(
            make_farm_operator_row(2022, None, "30"),
            make_farm_operator_row(2022, None, "99", principal_desc),
            make_farm_operator_row(2022, "001", " (D)"),
        ),
        make_farm_operator_row(2002, None, "40"),
        make_farm_operator_row(2022, "001", "7", "HIRED", "LABOR")
        | hired_labor_fields
        | {"class_desc": "HIRED, GE 150 DAYS"},
        make_farm_operator_row(2022, "001", "99", "HIRED", "LABOR")
        | hired_labor_fields
        | {"class_desc": "HIRED, LT 150 DAYS"},
    ]
    assert values(
        farm.farm_census_measures(
            spark, write_tables(tmp_path, farm_census=census_rows)
        ).drop("state_fips")
    ) == [
        *(
            ("000", year, "prop", count)
            for year, count in ((2002, 40), (2012, 10), (2017, 20), (2022, 30))
        ),
        *(("001", 2022, "prop", None), ("001", 2022, "ws", 7)),
    ]


def test_farm_export_reports_missing_values_and_writes_output(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        farm_census=[
            make_farm_operator_row(2002, "001", "(D)"),
            make_farm_operator_row(2022, "001", "40"),
        ],
    )
    farm.farm_jobs_export(spark, data_dir, data_dir)
    missing_df = StoredTable(spark, f"{data_dir}/missing_farm_figures").read()
    assert values(missing_df, "year", "prop", "ws") == [
        (2002, None, None),
        (2022, 40, None),
    ]
    assert "missing_farm_figures: 2 found" in caplog.text
    export_df = read_export(spark, data_dir, "farm_jobs").filter(
        "year IN ('2001', '2007', '2024')"
    )
    assert values(export_df) == [
        ("0001", "001", year, "Ash, Upper", "11", jobs)
        for year, jobs in (("2001", "0.0"), ("2007", "10.0"), ("2024", "40.0"))
    ]


def test_forecast_fits_local_jobs_proportional_to_national_jobs_squared(
    spark, tmp_path
):
    national_jobs = {2016: 1, 2017: 2, 2018: 3, 2019: 4, 2020: 5, 2025: 10}
    data_dir = write_tables(
        tmp_path,
        **CROSSWALKS,
        payroll_quarters=[
            make_report(4 * 3 * jobs**2, year=year)
            for year, jobs in national_jobs.items()
        ],
        series_catalog=[
            {
                "series_id": "N",
                "list_name": "jobs",
                "naics": "11",
                "own_code": "5",
                "ind": "farm",
            }
        ],
        series_points=[
            make_series_observation("N", "us", year, jobs, provider="forecast")
            for year, jobs in national_jobs.items()
        ],
    )
    forecast = values(
        models.area_jobs_forecast(spark, data_dir, data_dir),
        "year",
        "training_years",
        "forecast_jobs",
    )
    assert forecast == [pytest.approx((2025, 5, 300))] * 3
    coefficients = values(
        StoredTable(spark, f"{data_dir}/forecast_coefficients").read(),
        "intercept",
        "slope",
    )
    assert coefficients == [pytest.approx((math.log(3), 2))] * 3


def test_local_jobs_are_allocated_to_base_sectors_by_dollar_income(spark, tmp_path):
    # Farm proprietor receipts are 3 (in thousands) and federal wages are 1,000, so the 40 local jobs split 30/10.
    data_dir = write_tables(
        tmp_path,
        **CROSSWALKS,
        payroll_quarters=[
            make_account_report("F", 20, own_code="1"),
            make_account_report("L", 160, naics="211110"),
        ],
        proprietor_survey=[make_proprietor_row(2020, "001", "11", 2, receipts=3)],
    )
    assigned_df = analysis.base_industry_assignment(spark, data_dir).filter(
        "area_type = 'county'"
    )
    assert values(assigned_df, "naics", "inc", "assigned_jobs") == [
        ("01", 1_000, 15),
        ("11", 3_000, 32),
        ("21", 1_000, 0),
    ]


def test_proprietor_growth_is_zero_when_public_employment_is_withheld(spark, tmp_path):
    public_rows = [
        make_public_employment_row(FIRST, sector, 10, year=2019)
        for sector in ("11", "21")
    ]
    public_rows += [
        make_public_employment_row(FIRST, "11", 15),
        make_public_employment_row(FIRST, "21", 0, withheld=True),
        make_public_employment_row(FIRST, "10", 9, owner="3"),
    ]
    proprietor_rows = [
        make_proprietor_row(2019, "001", sector, 4) for sector in ("11", "21")
    ]
    data_dir = write_tables(
        tmp_path,
        **CROSSWALKS,
        public_annual=public_rows,
        proprietor_survey=proprietor_rows,
    )
    jobs_df = estimates.public_jobs_estimate(spark, data_dir).filter(
        "year = 2020 AND area_type = 'county'"
    )
    assert values(jobs_df, "naics", "ws", "prop", "withheld") == [
        ("03", 9, 0, False),
        ("10", 0, 10, False),
        ("11", 15, 6, False),
        ("21", 0, 4, True),
    ]
