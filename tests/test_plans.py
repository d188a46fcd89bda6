"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import lit

from jobtally.cli import JOBS
from jobtally.operators.partitioning import MAX_BROADCAST_ROWS, broadcast_if_small
from jobtally.plans import stages
from jobtally.sources.inputs import Inputs


def get_pushed_filter_years(scan: str) -> set[int]:
    """Return the years selected by a scan's pushed filters."""
    return set(
        map(int, re.search(r"(?:EqualTo|In)\(year, ?\[?([\d,]+)", scan)[1].split(","))
    )


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_quarters", 0),
        ("farm_facet_query", 0),
        ("population_age_bands", 1),
        ("projection_splice", 1),
        ("forecast_vintage_panel", 1),
        ("crosswalk_gaps", 1),
        ("withheld_cell_raking", 1),
        ("approx_dominant_employers", 1),
        ("series_gap_fill", 2),
        ("suppression_flags", 2),
        ("employer_disclosure_risk", 3),
        ("payroll_area_cells", 6),
    ],
)
def test_jobs_avoid_expensive_operators_and_stay_within_shuffle_limit(
    spark, messy, plan_of, name, shuffles
):
    plan = plan_of(JOBS[name](spark, messy))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|SinglePartition", plan
    )
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles


def test_payroll_cells_prune_name_column_from_main_report_scan(spark, messy, plan_of):
    plan = plan_of(stages.build_payroll_cells(Inputs(spark, messy)))
    narrow_scan, wide_scan = sorted(
        (line for line in plan.splitlines() if "payroll_quarters.parquet" in line),
        key=len,
    )
    assert "lglnm" not in narrow_scan
    assert max(get_pushed_filter_years(wide_scan)) == 2013


def test_out_of_range_legacy_record_adds_only_its_year_to_pushed_filter(
    spark, messy, plan_of
):
    inputs = Inputs(spark, messy)
    out_of_range_df = inputs["payroll_legacy"].withColumn("year", lit(2024))
    plan = plan_of(
        stages.build_payroll_cells(
            inputs.replacing(
                payroll_legacy=inputs["payroll_legacy"].union(out_of_range_df)
            )
        )
    )
    (wide_scan,) = (
        line
        for line in plan.splitlines()
        if "payroll_quarters.parquet" in line and "lglnm" in line
    )
    assert {year for year in get_pushed_filter_years(wide_scan) if year > 2013} == {
        2024
    }


def test_current_and_additive_cells_share_one_rollup(spark, messy, plan_of):
    plan = plan_of(JOBS["current_area_cells"](spark, messy))
    assert plan.count("Generate stack") == 1 and "LeftOuter" not in plan


def test_facet_filters_are_pushed_down_to_scan(spark, messy, plan_of):
    assert "EqualTo(source_desc,CENSUS)" in plan_of(
        JOBS["farm_facet_query"](spark, messy)
    )


@pytest.mark.parametrize(
    "name", ["largest_establishments", "reclassified_establishments"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, messy, plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(JOBS[name](spark, messy)))


@pytest.mark.parametrize(
    ("count", "broadcast"),
    [(MAX_BROADCAST_ROWS, True), (MAX_BROADCAST_ROWS + 1, False)],
)
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, count, broadcast):
    large_df = spark.range(10**9)
    assert (
        "Broadcast" in plan_of(large_df.join(broadcast_if_small(large_df, count), "id"))
    ) == broadcast
