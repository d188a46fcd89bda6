"""Tests for the 80/3 suppression rule on handcrafted cells and for disclosure control in public releases."""

import pytest

from jobtally.operators import disclosure, employers
from jobtally.plans.disclosure import publish_jobs_release
from jobtally.storage.releases import ReleaseExistsError
from jobtally.storage.tables import StoredTable
from tests.building import (
    make_bridge_rows,
    make_df,
    make_industry,
    make_report,
    values,
    write_tables,
)

PRIMARY = (True, False)
COMPLEMENT = (False, True)
SHOWN = (False, False)
UNDECIDED = (None, False)

# Area, industry, jobs, firms, largest firm, public jobs, then the expected flags in strict and non-strict mode.
CASES = [
    ("three firms", "11", 50, 3, 20, 0, PRIMARY, PRIMARY),
    ("three firms", "21", 80, 10, 20, 70, COMPLEMENT, COMPLEMENT),
    ("three firms", "23", 500, 40, 100, 450, SHOWN, SHOWN),
    ("two hidden", "11", 100, 9, 80, 0, PRIMARY, PRIMARY),
    ("two hidden", "21", 30, 2, 20, 0, PRIMARY, PRIMARY),
    ("two hidden", "23", 100, 4, 79, 0, SHOWN, SHOWN),
    ("public", "11", 101, 1, 101, 100, SHOWN, SHOWN),
    ("public", "21", 0, 5, 0, 0, SHOWN, SHOWN),
    ("nothing public", "11", 40, 2, 30, None, PRIMARY, UNDECIDED),
    ("nothing public", "21", 60, 8, 10, None, COMPLEMENT, SHOWN),
    ("nothing public", "23", 60, 9, 10, None, SHOWN, SHOWN),
    ("alone", "11", 10, 1, 10, 0, PRIMARY, PRIMARY),
    ("no jobs", "11", 0, 5, 0, 9, COMPLEMENT, UNDECIDED),
    ("no jobs", "21", 9, 1, 9, 0, PRIMARY, PRIMARY),
    ("no jobs", "23", 50, 9, 9, 0, SHOWN, SHOWN),
    ("fractions", "11", 50, 3 + 1e-12, 1, 0, PRIMARY, PRIMARY),
    ("fractions", "21", 60 + 1e-12, 9, 1, 0, COMPLEMENT, COMPLEMENT),
    ("fractions", "23", 60, 9, 1, 0, SHOWN, SHOWN),
]


@pytest.mark.parametrize("strict", [True, False])
def test_suppress_sets_flags_and_masks_values(spark, strict):
    schema = "area_id string, naics string, jobs double, firms double, largest_firm bigint, public_jobs double"
    cells_df = make_df(spark, schema, [case[:6] for case in CASES]).selectExpr(
        "*", "1 year", "2 lvl", "'' area_type"
    )
    masked_df = disclosure.suppress(cells_df, strict=strict)
    expected = []
    for area, naics, jobs, _, largest_firm, _, *flags_by_mode in CASES:
        flags = flags_by_mode[not strict]
        expected.append(
            (
                area,
                naics,
                *flags,
                *((jobs, largest_firm) if flags == SHOWN else (None, None)),
            )
        )
    assert values(
        masked_df,
        "area_id",
        "naics",
        *disclosure.SUPPRESSION_FLAG_COLUMNS[:2],
        "final_jobs",
        "largest_firm",
    ) == sorted(expected)


def test_release_omits_suppressed_values_and_cannot_be_overwritten(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        payroll_quarters=[
            make_report(444),
            *[make_report(40, own_code="3", run=str(unit)) for unit in range(5)],
        ],
        industry_tree=[make_industry("111110")],
        area_bridge=make_bridge_rows("001")[:1],
    )
    release_df = publish_jobs_release(spark, folder, folder)
    assert release_df.columns == [
        "year",
        "state_fips",
        "area_type",
        "area_id",
        "ind_code",
        "jobs",
        "vintage",
        "version",
    ]
    assert values(release_df, "area_id", "ind_code", "jobs") == [
        ("001", "10", 161),
        ("001", "11", None),
        ("001", "3", 50),
    ]
    with pytest.raises(ReleaseExistsError):
        publish_jobs_release(spark, folder, folder, strict=True)
    strict_release_df = publish_jobs_release(
        spark, folder, folder, strict=True, version="v2"
    )
    assert values(strict_release_df, "jobs", "version") == [
        (161, "v2"),
        (None, "v2"),
        (None, "v2"),
    ]


def test_single_county_region_is_reported_as_exposed_unless_closure_is_enabled(
    spark, tmp_path, caplog
):
    # The county value is already public and is not suppressed, but the identical region and state values are.
    public_row = {
        "area_fips": "0001001",
        "year": 2020,
        "own_code": "5",
        "industry_code": "11",
        "annual_avg_emplvl": 111,
    }
    folder = write_tables(
        tmp_path,
        payroll_quarters=[make_report(444)],
        industry_tree=[make_industry("111110")],
        area_bridge=make_bridge_rows("001"),
        public_annual=[public_row],
    )

    def read_exposed_pairs(version):
        pairs_df = StoredTable(
            spark, f"{folder}/confidential/2024-{version}/exposed_pairs"
        ).read()
        return values(pairs_df, "naics", "county_id", "masked_area_id", "jobs")

    assert values(
        publish_jobs_release(spark, folder, folder).dropna(), "area_id", "jobs"
    ) == [("001", 111)]
    assert read_exposed_pairs("v1") == [
        ("11", "0001001", "0001000", 111),
        ("11", "0001001", "0001801", 111),
    ]
    assert (
        publish_jobs_release(spark, folder, folder, version="v2", closure=True)
        .dropna()
        .isEmpty()
    )
    assert read_exposed_pairs("v2") == [] and caplog.text.count("exposed_pairs: ") == 1


def test_closure_leaves_no_exposed_pairs_in_sample_data(spark, sample, tmp_path):
    assert (
        publish_jobs_release(spark, sample, str(tmp_path), closure=True)
        .dropna()
        .count()
        > 0
    )
    assert (
        StoredTable(spark, f"{tmp_path}/confidential/2024-v1/exposed_pairs")
        .read()
        .isEmpty()
    )


def test_diff_releases_classifies_changes_in_published_values(spark):
    def make_release(**jobs_by_industry):
        df = make_df(
            spark, "ind_code string, jobs double", list(jobs_by_industry.items())
        )
        return df.selectExpr(
            "*", "1 year", "'' state_fips", "'' area_type", "'' area_id"
        )

    changes_df = disclosure.diff_releases(
        make_release(a=None, b=1, c=None, d=1, e=1, f=None),
        make_release(b=None, c=2, d=2, e=1 + 1e-9, f=None, g=None),
    )
    assert values(changes_df, "ind_code", "status", "prior_jobs", "current_jobs") == [
        ("a", "removed", None, None),
        ("b", "newly_masked", 1, None),
        ("c", "newly_shown", None, 2),
        ("d", "revised", 1, 2),
        ("g", "added", None, None),
    ]


def test_cell_dominated_by_multi_establishment_employer_is_at_risk(spark):
    chain_reports = [make_report(10, run=str(unit)) for unit in range(16)]
    independent_reports = [
        make_report(10, ein=None, ui_acct_num=account)
        for account in ("B", "C", "D", "E1")
    ]
    risk_df = employers.assess_employer_risk(
        make_df(spark, "payroll_quarters", chain_reports + independent_reports),
        make_df(spark, "industry_tree", [make_industry("111110")]),
        make_df(spark, "area_bridge", make_bridge_rows("001")),
    )
    assert set(
        values(risk_df, "employers", "establishments", "top_job_months", "at_risk")
    ) == {(5, 20, 480, True)}
