"""Tests for aggregating payroll reports into area cells, using hand-built rows."""

from decimal import Decimal

import pytest

from jobtally.operators import cells, dynamics, editions, establishments
from jobtally.plans import payroll, quality, stages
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
from tests.comparing import assert_same_rows

INDUSTRY_TREE_ROWS = [make_industry("111110", year) for year in (2006, 2019, 2020)]


def make_legacy_report(jobs: str, **overrides) -> dict:
    return make_report(**overrides) | {
        "equisesakey": "A10",
        "pl_add1": "",
        "avg_emp": Decimal(jobs),
    }


def listing_of(spark, reports=(), legacy=(), tree=INDUSTRY_TREE_ROWS):
    tables = {
        "payroll_quarters": reports,
        "payroll_legacy": legacy,
        "industry_tree": tree,
    }
    return establishments.build_firm_listing(
        *[make_df(spark, name, rows) for name, rows in tables.items()]
    )


def build_area_cells(spark, listing_df):
    bridge_rows = [*make_bridge_rows("001"), ("0001", "900", "state", "0001000", None)]
    return cells.area_cells_from_listing(
        listing_df, make_df(spark, "area_bridge", bridge_rows)
    )


def test_drops_reports_with_invalid_quarter_or_county(spark):
    invalid_overrides = [
        {"cnty": "900"},
        {"cnty": None},
        {"quarter": 5},
        {"quarter": 0},
        {"quarter": None},
    ]
    reports_df = make_df(
        spark,
        "payroll_quarters",
        [
            make_report(run=None),
            *[make_report(**overrides) for overrides in invalid_overrides],
        ],
    )
    assert values(
        establishments.compute_quarterly_employment(reports_df), "seasid", "avg_emp"
    ) == [("A1", 10)]


def test_missing_quarters_and_null_months_add_no_jobs(spark):
    reports = [
        make_report(m1emp=9, m2emp=12, m3emp=15),
        make_report(quarter=2, m2emp=None),
    ]
    assert values(listing_of(spark, reports), "avg_emp_annual", "tot_wages_annual") == [
        (3, 2000)
    ]


def test_monthly_employment_near_integer_limit_does_not_overflow(spark):
    assert values(
        listing_of(spark, [make_report(2_000_000_000)]), "avg_emp_annual"
    ) == [(500_000_000,)]


def test_name_and_address_come_from_same_report(spark):
    reports = [
        make_report(quarter=2, lglnm="Later"),
        make_report(pl_add2="Unit 2"),
        make_report(lglnm="Amended", pl_add1="Road"),
    ]
    assert values(listing_of(spark, reports), "lglname", "pl_add") == [(None, "Unit 2")]


def test_removes_only_exact_duplicates(spark):
    legacy_reports = [
        make_legacy_report("2.5"),
        make_legacy_report("2.5", lglname="Other"),
        make_legacy_report("1", year=2019),
        make_legacy_report("1", year=2019),
    ]
    listing_df = listing_of(spark, [make_report(tax_wages=None)], legacy_reports)
    assert values(listing_df, "year", "lglname") == [
        (2019, None),
        (2020, "Other"),
        (2020, None),
    ]


def test_government_ownership_maps_to_separate_industry_codes(spark):
    listing_df = listing_of(
        spark, [make_report(4, own_code=own_code) for own_code in ("2", "3", "0", None)]
    )
    actual = values(
        cells.county_cells(cells.aggregate_county_industry(listing_df)).filter(
            "lvl <= 3"
        ),
        "naics",
        "employment",
    )
    assert actual == [
        ("02", 1),
        ("022", 1),
        ("03", 1),
        ("033", 1),
        ("10", 4),
        ("1001", 2),
    ]


@pytest.mark.parametrize(
    ("twelfths", "jobs"), [(30, 2), (42, 4), (33, 3), (54, 4), (90, 8)]
)
def test_employment_rounds_half_to_even(spark, twelfths, jobs):
    listing_df = listing_of(
        spark, [make_report(0, m1emp=1, run=str(unit)) for unit in range(twelfths)]
    )
    assert set(
        values(build_area_cells(spark, listing_df.repartition(7)), "employment")
    ) == {(jobs,)}


def test_unknown_county_is_excluded_only_in_double_listed_year(spark):
    listing_df = listing_of(
        spark,
        legacy=[
            make_legacy_report("5", year=year, cnty="900") for year in (2006, 2019)
        ],
    )
    assert values(
        build_area_cells(spark, listing_df).filter("lvl = 0"), "year", "area_type"
    ) == [(2019, "state")]


def test_direct_area_aggregation_matches_staged_aggregation(spark, messy):
    inputs = Inputs(spark, messy)
    county_cells_df = cells.county_cells(
        cells.aggregate_county_industry(stages.build_listing(inputs))
    )
    expected_df = cells.aggregate_area_cells(
        county_cells_df, inputs["area_bridge"]
    ).filter("lvl IN (0, 4)")
    assert_same_rows(stages.build_payroll_cells(inputs, [0, 4]), expected_df)


def test_region_spanning_two_states_aggregates_to_one_cell(spark, tmp_path):
    states = ("0001", "0002")
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=[make_report(8, state_fips=state) for state in states],
        area_bridge=[(state, "001", "region", "0001801", None) for state in states],
        industry_tree=INDUSTRY_TREE_ROWS,
    )
    assert values(
        payroll.payroll_area_cells(spark, data_dir).filter("lvl = 0"), "employment"
    ) == [(4,)]


def test_legacy_records_count_once_in_current_and_all_report_totals(spark, tmp_path):
    duplicate_reports = [make_report(tax_wages=None)] * 2
    relocated_reports = [
        make_report(8, run="1", cnty="002"),
        make_report(8, run="1", cnty="900"),
    ]
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=duplicate_reports + relocated_reports,
        payroll_legacy=[
            make_legacy_report("2.5"),
            make_legacy_report("7", year=2019),
            make_legacy_report("7", year=2019),
        ],
        area_bridge=[make_bridge_rows(county)[0] for county in ("001", "002")],
        industry_tree=INDUSTRY_TREE_ROWS,
    )
    assert values(
        payroll.current_area_cells(spark, data_dir)
        .filter("lvl = 0")
        .drop("lvl", "area_type", "naics")
    ) == [
        (2019, "0001001", 7, 1000, 7, 1, 7, 1000),
        (2020, "0001001", 2, 1000, 2, 1, 8, 3000),
        (2020, "0001002", None, None, None, 0, 2, 1000),
    ]


def test_county_cells_equal_union_of_private_government_and_total_views(spark, messy):
    payroll.county_cells(spark, messy)
    union_df = spark.sql(
        "TABLE private_cells UNION ALL TABLE government_cells UNION ALL TABLE total_cells"
    )
    assert_same_rows(union_df, spark.table("county_cells"))


def test_rebuild_overwrites_firm_listing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, payroll_quarters=[make_report()], industry_tree=INDUSTRY_TREE_ROWS
    )
    assert [
        payroll.firm_listing_build(spark, data_dir, data_dir).count() for _ in range(2)
    ] == [1, 1]


def test_amounts_split_evenly_across_successor_codes_at_each_edition(spark):
    tree_rows = [
        make_industry("111110", 2019, next_codes=["111120", "111130", "111130", None]),
        make_industry("111120", 2020, next_codes=["111130", "111140"]),
        make_industry("111140", 2021, next_codes=["999999"]),
    ]
    listing_df = listing_of(spark, [make_report(32, year=2019)], tree=tree_rows)
    restated_df = editions.restate_to_latest_codes(
        listing_df, make_df(spark, "industry_tree", tree_rows)
    )
    assert values(restated_df, "naics6_code", "employment") == [
        ("111130", 6),
        ("111140", 2),
    ]


def test_establishment_with_gap_year_counts_as_closing_and_opening(spark):
    continuing_reports = [
        make_report(jobs, year=year, run="1")
        for year, jobs in {2018: 40, 2019: 48, 2020: 44}.items()
    ]
    reports_df = make_df(
        spark,
        "payroll_quarters",
        [make_report(8, year=2018), make_report(12, year=2020), *continuing_reports],
    )
    assert values(dynamics.compute_job_flows(reports_df)) == [
        ("0001", 2019, 0, 1, 0, 2, 2, 0),
        ("0001", 2020, 1, 0, 3, 0, 0, 1),
    ]


def test_invalid_reports_are_quarantined_with_first_failed_check(spark, tmp_path):
    invalid_reports = {
        "bad_quarter": make_report(quarter=0, cnty=None),
        "missing_month": make_report(m3emp=None),
        "no_county": make_report(cnty="900", naics=None),
        "unknown_industry": make_report(naics="111110 ", cnty="999"),
        "unmapped_county": make_report(None, cnty="999"),
    }
    reports = [make_report(), *invalid_reports.values()]
    data_dir = write_tables(
        tmp_path,
        payroll_quarters=reports,
        industry_tree=INDUSTRY_TREE_ROWS,
        area_bridge=make_bridge_rows("001"),
    )
    assert (
        values(quality.report_validation(spark, data_dir, data_dir), "reports")
        == [(1,)] * 6
    )
    quarantined_df = StoredTable(spark, f"{data_dir}/report_quarantine").read()
    assert values(quarantined_df, "verdict", "report_id") == [
        (reason, row["report_id"]) for reason, row in invalid_reports.items()
    ]
