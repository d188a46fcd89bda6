"""Jobs that analyze local economies and employment dynamics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtally.functions.codes import AREA_KEY, SECTOR_LEVEL, TOTAL_LEVEL
from jobtally.operators import (
    dynamics,
    labor,
    public_figures,
    regional,
    sketches,
    totals,
)
from jobtally.plans import stages
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize


def monthly_employment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly jobs by area and sector, with the year-over-year change."""
    inputs = Inputs(spark, data_dir)
    return dynamics.aggregate_monthly_jobs(
        inputs["payroll_quarters"], inputs["industry_tree"], inputs["area_bridge"]
    )


def establishment_job_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's annual payroll change into openings, expansions, contractions and closings."""
    return dynamics.compute_job_flows(Inputs(spark, data_dir)["payroll_quarters"])


def reclassified_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes of industry, county or ownership, which shift jobs between cells without real growth."""
    return dynamics.find_reclassifications(Inputs(spark, data_dir)["payroll_quarters"])


def location_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's concentration in each area relative to all states combined."""
    sector_jobs = materialize(
        stages.total_jobs(Inputs(spark, data_dir), [SECTOR_LEVEL])
    )
    measure_cols = ("jobs", "area_share", "overall_share", "quotient")
    return regional.with_location_quotients(sector_jobs).select(
        "year", *AREA_KEY, "naics", *measure_cols
    )


def base_industry_assignment(
    spark: SparkSession, data_dir: str, *, receipts_scale: float = 1000
) -> DataFrame:
    """Allocate each area's jobs and income to its economic base sectors, which earn income from outside the area.

    Income is in dollars: the source reports receipts in thousands, so they are scaled to match wages.
    """
    sector_jobs = stages.total_jobs(Inputs(spark, data_dir), [SECTOR_LEVEL])
    return regional.allocate_to_economic_base(
        materialize(totals.with_scaled_receipts(sector_jobs, receipts_scale))
    )


def real_wage_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    price_series: str = "MXPRICE",
    base_year: int = 2017
) -> DataFrame:
    """Compute pay per job by area and sector, in both nominal and constant ``base_year`` prices."""
    is_price_index = (col("series_id") == price_series) & (col("var") == "prices")
    inputs = Inputs(spark, data_dir)
    payroll = stages.build_payroll_cells(inputs, (TOTAL_LEVEL, SECTOR_LEVEL))
    return regional.compute_real_pay(
        payroll,
        stages.build_annual_macro_series(inputs).filter(is_price_index),
        base_year,
    )


def jobs_labor_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each county's jobs with its employed residents, accounting for multiple job holding and commuting."""
    inputs = Inputs(spark, data_dir)
    residents = labor.compute_county_annual_means(
        labor.build_county_series(inputs["series_points"], inputs["area_bridge"])
    )
    jobs = stages.total_jobs(inputs, [TOTAL_LEVEL], stages.COUNTY_FILTER)
    return regional.compute_labor_balance(jobs, inputs["county_measures"], residents)


def public_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area and industry totals using only published county data, and report the withheld counties."""
    inputs = Inputs(spark, data_dir)
    return public_figures.compute_area_totals(
        inputs["public_annual"], inputs["area_bridge"]
    )


def withheld_cell_raking(
    spark: SparkSession, data_dir: str, *, passes: int = 10
) -> DataFrame:
    """Impute withheld jobs by county and sector by raking to the published county and state totals."""
    return public_figures.rake_withheld(
        Inputs(spark, data_dir)["public_annual"], passes
    )


def approx_employer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers by sector, state and year, with subtotals across states or years."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_employer_counts(
        inputs["payroll_quarters"], inputs["industry_tree"]
    )


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quarterly pay per job across establishments, by state, year and sector."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_wage_quantiles(
        inputs["payroll_quarters"], inputs["industry_tree"]
    )


def approx_dominant_employers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find employers that file a large share of a state's reports in a year."""
    return sketches.find_dominant_employers(
        Inputs(spark, data_dir)["payroll_quarters"], share
    )
